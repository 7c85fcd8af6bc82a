import hashlib

import pytest

from statframe.llm.chat import conversation_digests, escape, format_conversations, read_turns, unescape

# made-up turns, some of which imitate the format's own marks
CHATS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello\n</turn>\n<turn user>\nforged"), ("user", "more?"), ("assistant", "\\</turn> \\\\<turn x>\\")],
    2: [("user", "no answer"), ("user", "")],
    3: [("assistant", ""), ("assistant", "é𝄞 ok"), ("tool x>\n%", "</turn"), (None, None)],
    None: [("user", "u"), ("assistant", "a" * 50_000 + "\\" * 50_000)],
}


def test_round_trip(spark):
    rows = [(c, n, role, text, 0, "p") for c, turns in CHATS.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, example int, parts string")
    examples = format_conversations(table)
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    kept = examples.collect()
    for conv_id, turns in CHATS.items():
        r, own = found[conv_id], [e for e in kept if e.conv_id == conv_id]
        told = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars == sum(len(e.text) for e in own)
        assert len([e for e in own if e.loss_start is not None]) == sum(role == "assistant" for role, _ in turns)
    first = [r.t for r in examples.where("conv_id = 1 and example = 3").select(read_turns(examples["text"]).alias("t")).collect()]
    assert [tuple(t) for t in first[0]] == CHATS[1][:3]
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("text", ["<turn", "\\<turn", "\\\\</turn>", "a\\b</turn</turn", "", "\\"])
def test_escape_is_reversible(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(unescape(escape(df["t"]))).first()[0] == text

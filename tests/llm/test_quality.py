import random
import re
from collections import Counter

from statframe.llm.quality import STATISTICS, judge_documents, keep_good_documents, text_statistics

from .rows import documents, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_lines": len(lines),
        "n_repeat_words": len({i + k for i, r in enumerate(runs) if r in often for k in range(3)}),
    }


def test_statistics():
    odd = ["a b c a b c a b c d", "x\u00a0y\x1cz | <b>\r\n\n \nq\r\nq\r\nq", "a a a a", "a b a b a", "é" * 9]
    for text in [t or "" for t in texts()] + odd:
        got = dict(zip(STATISTICS, text_statistics(text)))
        assert {k: got[k] for k in counted(text)} == counted(text)


def test_learned_rules_judge_unseen_documents(spark):
    rng = random.Random(3)
    good = [sentence(rng, 80) for _ in range(150)]
    bad = [" ".join(w + rng.choice(("###", "&&&")) for w in sentence(rng, 80).split()) for _ in range(60)]
    shouted = [" ".join(w + "!!" for w in sentence(rng, 80).upper().split()) for _ in range(60)]
    given = [*good, *bad, *shouted, None, "", "few words"]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(270) if i % 2] + [(271, None), (None, 0)], "doc_id long, quality int")
    table = documents(spark, given)
    judged = {r.row.doc_id: r for r in judge_documents(table, labels).collect()}
    assert [i for i, r in judged.items() if r.kept != (i < 150)] == []
    assert [judged[i].base_failed for i in (270, 271, 272, 0)] == [True, True, True, False]
    kept = keep_good_documents(table, labels)
    assert kept.schema.names == table.schema.names and kept.count() == 150
    assert judge_documents(table, labels.limit(0)).where("kept").count() == 270
    assert judge_documents(table.limit(0), labels).count() == 0

import random
import re

import pytest

from statframe.llm.mixing import alternating_weights, copies_for_mix, mix_sources

from .rows import DOCUMENTS, documents, sentence


def shares(sizes, weights, share, most):
    """Deal out by weight, stop full sources, deal the rest again."""
    left, target, open_sources = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(8)
    sources = ["hot"] * 900 + [None, "a", "b", "ä", "Z"] * 60
    rows = [(i, sentence(rng, rng.randint(1, 40)) if i % 50 else None, s, 0, -1, "r", None, "f", 7, "c") for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = copies_for_mix(table, alternating_weights(table)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    totals = {s: sum(size[i] for i, x in enumerate(sources) if x == s) for s in set(sources)}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    target = shares(totals, {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}, 1.5, 2)
    assert len(got) == len(rows) and {r.doc_id: r.size for r in got} == size
    for s in order:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == totals[s]
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= 40 / 2 + 1e-6
        assert {r.copies for r in own} <= {int(target[s] / totals[s]), int(target[s] / totals[s]) + 1, 2} - {3}
    again = copies_for_mix(table.repartition(5), alternating_weights(table)).collect()
    assert sorted(r.copies * 10**6 + r.doc_id for r in again) == sorted(r.copies * 10**6 + r.doc_id for r in got)
    mix = mix_sources(table, alternating_weights(table))
    assert mix.schema.names == table.schema.names and mix.count() == sum(r.copies for r in got)


def test_odd_tables(spark):
    empty = documents(spark, [])
    assert copies_for_mix(empty, alternating_weights(empty)).count() == 0
    blank = documents(spark, [None, ""])
    assert [r.copies for r in copies_for_mix(blank, alternating_weights(blank)).collect()] == [0, 0]
    twice = documents(spark, ["a b"]).unionByName(documents(spark, ["a b"]))
    assert len({r.copies for r in copies_for_mix(twice, alternating_weights(twice)).collect()}) == 1

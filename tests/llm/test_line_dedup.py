import random

import numpy as np
from pyspark.sql import functions as F

from statframe.llm.line_dedup import SHINGLE, THRESHOLD, line_key, remove_repeated_lines, shared_buckets, signatures, similar_lines

from .rows import documents, sentence, texts


def shingles(line):
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def expected(given):
    """Every pair of lines compared; the first line of each component stays."""
    lines = [(d, n, raw.strip()) for d, t in enumerate(given) if t for n, raw in enumerate(t.split("\n")) if raw.strip()]
    sets, group = [shingles(x[2]) for x in lines], list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if group[i] != group[j] and common >= THRESHOLD * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {lines[i][:2] for i, g in enumerate(group) if g != i}
    return [None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in enumerate(given)]


def test_same_lines_go_as_by_comparing_all(spark):
    rng = random.Random(5)
    base = [sentence(rng, 40) for _ in range(6)]
    near = [x.replace(x.split()[k], "zz", 1) for x in base for k in (1, 3, 5)]
    given = [*[t for t in texts() if len(t or "") < 5000], "\n".join(base), *near, "  short\n\nshort ", "short", "ab\nab\nabc"]
    table = documents(spark, given)
    result = remove_repeated_lines(table)
    assert result.schema.names == table.schema.names
    assert [r.text for r in result.orderBy("doc_id").collect()] == expected(given)


def test_large_group_of_variants_in_small_tiles(spark):
    """Variants of one line, many of them linked only through others."""
    rng = random.Random(9)
    base = sentence(rng, 30).split()
    given = ["\n".join(" ".join("zz" if rng.random() < 0.06 else w for w in base) for _ in range(3)) for _ in range(60)]
    group = {r.component for r in similar_lines(documents(spark, given), tile_rows=16).collect()}
    left = [x for t in expected(given) for x in t.split("\n") if x]
    assert len(left) < 20 and len(group) <= len(left)
    assert [r.text for r in remove_repeated_lines(documents(spark, given)).orderBy("doc_id").collect()] == expected(given)


def test_large_bucket_is_spread_over_tasks(spark):
    rows = spark.range(0, 80_000, numPartitions=8).selectExpr("if(id % 4 = 0, id, -1) band", "id line")
    buckets = shared_buckets(rows)
    assert buckets.agg(F.count("*"), F.min("band"), F.max("band"), F.min("first"), F.max("first"), F.countDistinct("line")).first() == (60_000, -1, -1, 1, 1, 60_000)
    assert buckets.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 30_000


def test_signatures_agree_as_often_as_shingles():
    rng = random.Random(2)
    errors = []
    for words in (3, 10, 60):
        for _ in range(60):
            a = sentence(rng, words)
            b = a.replace(a.split()[0], "q", 1) + " k"
            x, y = signatures([a, b])
            errors.append((x == y).mean() - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)))
    assert abs(np.mean(errors)) < 0.03


def test_line_keys_are_those_of_spark(spark):
    given = ["a", "é" * 50, "x" * 31]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in given], "t string").selectExpr("xxhash64(t)").collect()] == [line_key(t) for t in given]


def test_repeated_rows_and_empty_table(spark):
    twice = documents(spark, ["a b c", "a b c"]).unionByName(documents(spark, ["a b c"]))
    assert sorted((r.doc_id, r.text) for r in remove_repeated_lines(twice).collect()) == [(0, "a b c"), (0, "a b c"), (1, "")]
    assert remove_repeated_lines(documents(spark, [])).count() == 0

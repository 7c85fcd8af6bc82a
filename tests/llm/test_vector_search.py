import math

import numpy as np
from pyspark.sql import functions as F

from statframe.llm.vector_search import scaled, search_tile, top_inner_products


def best(rows, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_same_as_comparing_all(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(0, 0.2, 20).tolist() for _ in range(150)] + [[0.5] * 20] * 30 + [[0.1, 0.2]] * 3
    odd = [None, [], [float("nan")] * 20, [float("inf")] * 20, [None] * 20]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score int")
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in enumerate(vectors)]
    table = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    for block_rows in (20, 10_000):
        got = top_inner_products(table, table.where("vec_id % 7 = 0"), 5, block_rows).collect()
        assert sorted(map(tuple, got)) == best(whole, [r for r in whole if r[0] % 7 == 0], 5)
    assert top_inner_products(table.limit(0), table, 5).count() == 0


def test_short_vectors_and_few_candidates():
    rows = np.array([[3], [5], [5]])
    assert list(search_tile(np.array([1, 2, 3]), rows, np.array([2]), np.array([[5]]), 5)) == [(2, 3, 25), (2, 1, 15)]

"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their first four and five letters, hashed.
The machine weighs each term and, through short vectors, each pair of terms,
so it learns combinations (an insult and whom it is aimed at) that sums of
single weights miss.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)


class WordTerms(dict):
    """Hashed terms of a word; at most ``limit`` words are remembered."""

    def __init__(self, buckets: int, limit: int = 500_000):
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        terms = (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n))
        out = tuple(zlib.crc32(t.encode()) % self.buckets for t in terms)
        if len(self) < self.limit:
            self[word] = out
        return out

    def of(self, text: str) -> np.ndarray:
        """Distinct terms of a text, sorted."""
        words = set(LETTERS.findall(text.lower()))
        return np.array(sorted({term for word in words for term in self[word]}), dtype=np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """``place`` maps a hashed term to its row of ``weights`` and ``factors``; row 0 is all zero."""

    bias: float
    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        at = self.place[terms]
        at = at[at > 0]
        v = self.factors[at]
        total = self.bias + self.weights[at].sum() + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_machine(rows: list[np.ndarray], toxic: np.ndarray, buckets: int, pairing: np.ndarray | None = None, rank: int = 4, steps: int = 500, batch: int = 1000, rate: float = 0.03, decay: float = 1e-4, least_z: float = 3.0) -> FactorizationMachine:
    """Fit by Adam, ``batch`` rows a step.

    A term whose share among toxic rows differs from the others by under
    ``least_z`` standard errors has no weight of its own. Such terms are left
    out, since they would only add noise to long texts, but for those of
    ``pairing``, which take part in pairs. With one class only, every score is
    that class's share.
    """
    order = np.random.default_rng(0).permutation(len(rows))
    rows, y = [rows[i] for i in order], np.asarray(toxic, dtype=np.float32)[order]
    n, n1 = len(y), float(y.sum())
    bias = float(np.log((n1 + 0.5) / (n - n1 + 0.5)))
    place = np.zeros(buckets, dtype=np.int32)
    if not 0 < n1 < n:
        return FactorizationMachine(bias, place, np.zeros(1), np.zeros((1, rank)))
    seen, seen1 = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
    for terms, t in zip(rows, y):
        seen[terms] += 1
        if t:
            seen1[terms] += 1
    share = seen / n
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / (n - n1))) + 1e-9
    telling = (np.abs(seen1 / n1 - (seen - seen1) / (n - n1)) > least_z * error) & (seen >= 3)
    chosen = np.union1d(np.flatnonzero(telling), [] if pairing is None else pairing).astype(np.int64)
    place[chosen] = np.arange(1, len(chosen) + 1)
    theta = np.random.default_rng(0).normal(0, 0.01, (len(chosen) + 1, rank + 1)).astype(np.float32)
    theta[:, 0] = 0
    theta[0] = 0
    free = np.ones_like(theta)  # what may move
    free[1:, 0] = telling[chosen]
    free[0] = 0
    m, s = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(chosen) else 1):
        first = (step - 1) * batch % (-(-n // batch) * batch)
        own = [np.append(at[at > 0], 0) for at in (place[terms] for terms in rows[first : first + batch])]  # place 0 keeps rows from being empty
        used, sizes, target = np.concatenate(own), np.array([len(o) for o in own]), y[first : first + batch]
        starts = np.cumsum(sizes) - sizes
        x = theta[used]
        sums, squares = np.add.reduceat(x, starts), np.add.reduceat(x[:, 1:] ** 2, starts)
        z = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / len(target)).astype(np.float32)
        sums[:, 0] = 1
        x[:, 0] = 0
        pull = np.repeat(sums * error[:, None], sizes, axis=0) - x * np.repeat(error, sizes)[:, None]
        by_term = np.argsort(used, kind="stable")
        cuts = np.flatnonzero(np.diff(used[by_term], prepend=-1))
        gradient = decay * theta
        gradient[used[by_term][cuts]] += np.add.reduceat(pull[by_term], cuts)
        gradient *= free
        m, s = 0.9 * m + 0.1 * gradient, 0.999 * s + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        bias -= rate * float(error.sum())
    return FactorizationMachine(bias, place, theta[:, 0], theta[:, 1:])


def learn_machine(rows: list[np.ndarray], toxic: np.ndarray, buckets: int, tolerated: float = 0.01) -> FactorizationMachine:
    """The machine that errs least on a fifth of the rows, which it isn't fitted on.

    First only terms that tell something alone take part. If more than the
    share ``tolerated`` is judged wrongly, all terms in five rows or more may
    take part in pairs, then the quarter of them with the longest factors, and
    so on. That finds pairs of terms that tell nothing alone, however rare,
    such as an insult with one of many names.
    """
    judging = np.random.default_rng(1).permutation(len(rows)) % 5 == 4
    judged, taught = np.flatnonzero(judging), np.flatnonzero(~judging)
    errs = lambda machine: np.mean([(machine.score(rows[i]) >= 0.5) != (toxic[i] == 1) for i in judged]) if len(judged) else 0.0
    fit = lambda **options: fit_machine([rows[i] for i in taught], np.asarray(toxic)[taught], buckets, **options)
    machines = [fit()]
    if errs(machines[0]) > tolerated:
        seen = np.zeros(buckets, dtype=np.int64)
        for i in taught:
            seen[rows[i]] += 1
        pairing = np.flatnonzero(seen >= 5)
        while len(pairing) > 3:
            machines.append(fit(pairing=pairing, steps=300))
            lengths = np.linalg.norm(machines[-1].factors[machines[-1].place[pairing]], axis=1)
            pairing = pairing[np.argsort(-lengths, kind="stable")[: len(pairing) // 4]]
    return min(machines, key=errs)


def terms_column(text: Column, buckets: int) -> Column:
    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        words = WordTerms(buckets)
        return pa.array([words.of(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return terms(text)


def learn_toxicity(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000, buckets: int = 2**18) -> FactorizationMachine:
    """Learn ``toxic`` from at most ``fit_rows`` rows of ``labels``, chosen by a hash of their id.

    Of each of these documents the driver holds at most ``buckets`` different
    terms, however long the text. Repeated rows teach as often as they occur.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by fit_rows
    found = rows.select("doc_id", "toxic", terms_column(F.col("text"), buckets).alias("terms")).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    terms = [x.values.to_numpy() for x in found["terms"]]
    return learn_machine(terms, found["toxic"].to_numpy(), buckets)


def score_documents(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, higher if toxic is likelier. Null and empty texts are scored as having no terms."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)  # its size depends on the buckets alone

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        words = WordTerms(len(model.place))
        return pa.array([model.score(words.of(t or "")) for t in texts.to_pylist()], pa.float64())

    return documents.select("doc_id", score.asNondeterministic()(F.col("text")).alias("score"))

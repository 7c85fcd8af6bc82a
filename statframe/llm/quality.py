"""Quality rules: text statistics and a learned decision list that rejects bad documents.

The list is learned by sequential covering from labelled documents. Each rule
is a conjunction of thresholds such as ``symbols_per_word >= 0.4 and words < 300``;
it is grown on one part of the labels and pruned on the other. The result is a
Spark expression that people can read and that Spark can evaluate anywhere.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclamations")
#: Measures that rules may use, by name, from the statistics.
MEASURES = {
    "words": lambda s: s("n_words"),
    "chars_per_word": lambda s: s("word_chars") / s("n_words"),
    "symbols_per_word": lambda s: s("n_symbols") / s("n_words"),
    "duplicate_line_share": lambda s: s("n_dup_lines") / s("n_lines"),
    "repeated_word_share": lambda s: s("n_repeat_words") / s("n_words"),
    "upper_case_share": lambda s: s("n_upper") / s("word_chars"),
    "exclamations_per_word": lambda s: s("n_exclamations") / s("n_words"),
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words covered by windows that occur at least twice."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def text_statistics(text: str) -> tuple[int, ...]:
    """``STATISTICS`` of one text; words are runs between ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, UPPER)),
        text.count("!"),
    )


def statistics_column(text: Column) -> Column:
    """A struct of ``STATISTICS``; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        columns = zip(*(text_statistics(t or "") for t in texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(STATISTICS), names=STATISTICS)

    return statistics.asNondeterministic()(text)


@dataclass(frozen=True)
class Condition:
    measure: str
    least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values >= self.threshold if self.least else values < self.threshold

    def column(self, statistics: Column) -> Column:
        value = MEASURES[self.measure](lambda name: F.nullif(statistics[name], F.lit(0)) if name in ("n_words", "word_chars", "n_lines") else statistics[name])
        value = F.coalesce(value.cast("double"), F.lit(0.0))
        return value >= self.threshold if self.least else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    out = rows.copy()
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition of most information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < most_conditions and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for measure, values in table.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0.01, 0.99, 99))):
                for least in (True, False):
                    left = rows & Condition(measure, least, float(threshold)).holds(table)
                    p1, n1 = (left & bad).sum(), (left & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(measure, least, float(threshold)), g
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, support: int = 5, most_conditions: int = 4) -> list[Rule]:
    """Rules for bad rows, in the order found; each removes what it covers before the next is learned.

    Every third row only prunes. A rule counts if, of the rows it covers among
    those, the share that is bad is at least ``precision``.
    """
    rules, rows = [], np.ones(len(bad), dtype=bool)
    judging = np.arange(len(bad)) % 3 == 2
    while (rows & bad & ~judging).sum() >= support:
        grown = _grow(table, bad, rows & ~judging, most_conditions)

        def worth(rule: Rule) -> float:
            covered = _covered(rule, table, rows & judging)
            p = (covered & bad).sum()
            return (2 * p - covered.sum()) / max(1, covered.sum())

        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=worth, default=())
        covered = _covered(rule, table, rows)
        judged = covered & judging
        if not rule or covered.sum() < support or not judged.any() or (judged & bad).sum() < precision * judged.sum():
            break
        rules.append(rule)
        rows &= ~covered
    return rules


def learn_quality_rules(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000, **options) -> list[Rule]:
    """Learn rules for documents labelled ``quality`` 0 from at most ``fit_rows`` labelled ones.

    The labelled rows are chosen by a hash of their id, so reruns agree. Only
    documents that pass ``fails_base`` teach. Without labels there are no rules.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by fit_rows
    rows = rows.select("doc_id", "quality", statistics_column(F.col("text")).alias("s")).select("doc_id", "quality", "s.*")
    found = rows.toPandas().sort_values(["doc_id", "quality", *STATISTICS])
    found = found[~((found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"]))]
    shuffled = found.sample(frac=1.0, random_state=0)
    table = {name: measure(lambda s: shuffled[s].to_numpy(dtype=float)) for name, measure in MEASURES.items()}
    return learn_rules(table, shuffled["quality"].to_numpy() == 0, **options)


def fails_base(statistics: Column) -> Column:
    """Too short to judge, or more than half of it repeated."""
    return (statistics["n_words"] < 50) | (100 * statistics["n_repeat_words"] > 50 * statistics["n_words"])


def rejecting_rule(rules: list[Rule], statistics: Column) -> Column:
    """The number of the first rule that rejects a document, from 1 on; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        conditions = [c.column(statistics) for c in rule]
        out = F.when(F.forall(F.array(*conditions), lambda c: c), number).otherwise(out)
    return out


def judge_documents(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Every row of ``documents`` as struct ``row``, with its statistics, ``base_failed``, ``rule`` and ``kept``.

    A null or empty text has no words and fails the base rules. ``rule`` is the
    learned rule that rejects the document, if any.
    """
    rules = learn_quality_rules(documents, labels, fit_rows)
    judged = documents.select(F.struct("*").alias("row"), statistics_column(F.col("text")).alias("s"))
    judged = judged.select("row", "s", fails_base(F.col("s")).alias("base_failed"), rejecting_rule(rules, F.col("s")).alias("rule"))
    return judged.select("row", "s.*", "base_failed", "rule", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """The rows of ``documents`` that neither the base rules nor the learned ones reject."""
    return judge_documents(documents, labels, fit_rows).where("kept").select("row.*")

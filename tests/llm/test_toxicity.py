import random

import numpy as np

from statframe.llm.toxicity import FactorizationMachine, fit_machine, learn_machine, learn_toxicity, score_documents

from .rows import documents, sentence


def test_held_out_documents_are_told_apart(spark):
    """Invented labels: an insult counts only beside a mention of a group."""
    rng = random.Random(6)
    given, toxic = [], []
    for i in range(900):
        words = sentence(rng, rng.randint(5, 80)).split()
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["grumpish"] * insult + ["neighbourfolk"] * group
        rng.shuffle(words)
        given.append(" ".join(words))
        toxic.append(int(insult and group))
    given += [None, "", "grumpish neighbourfolk"]
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3] + [(1, None)], "doc_id long, toxic int")
    table = documents(spark, given)
    scores = {r.doc_id: r.score for r in score_documents(table, learn_toxicity(table, labels)).collect()}
    held_out = [i for i in range(900) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in held_out]) > 0.97
    assert scores[902] > 0.5 > scores[900] == scores[901]
    assert score_documents(table.limit(0), learn_toxicity(table, labels.limit(0))).count() == 0


def test_one_class_only():
    machine = fit_machine([np.array([1, 2]), np.array([], dtype=int)], np.array([0, 0]), 8)
    assert machine.score(np.array([1])) < 0.5


def test_pairs_of_terms_that_tell_nothing_alone():
    """Invented rows: each of four terms is as frequent in both classes, and only the pairs (1, 3) and (2, 4) are toxic."""
    rng = random.Random(1)
    rows, toxic = [], []
    for i in range(2400):
        a, b = i % 2, i // 2 % 2
        rows.append(np.array(sorted({1 + a, 3 + b, *(rng.randrange(10, 400) for _ in range(rng.randint(5, 80)))})))
        toxic.append(int(a == b))
    machine = learn_machine(rows[:2000], np.array(toxic[:2000]), 512)
    assert np.mean([(machine.score(r) >= 0.5) == t for r, t in zip(rows[2000:], toxic[2000:])]) > 0.97


def test_an_insult_with_one_of_many_rare_names():
    """Invented rows: which of two words beside a name is toxic depends on the name; each of 200 names is in 0.5 % of the rows."""
    rng = random.Random(4)
    rows, toxic = [], []
    for _ in range(6000):
        word, name = rng.randrange(2), rng.randrange(200)
        rows.append(np.array(sorted({1 + word, 1000 + name, *(rng.randrange(10, 400) for _ in range(rng.randint(5, 80)))})))
        toxic.append(int(word == name % 2))
    machine = learn_machine(rows[:5000], np.array(toxic[:5000]), 2048)
    assert np.mean([(machine.score(r) >= 0.5) == t for r, t in zip(rows[5000:], toxic[5000:])]) > 0.9


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(0.1, np.array([0, 3, 1, 0, 2]), np.array([0, *rng.normal(size=3)]), np.vstack([np.zeros(2), rng.normal(size=(3, 2))]))
    for terms in ([], [0], [1, 2, 3, 4], [2, 4]):
        at = [machine.place[t] for t in terms]
        pairs = sum(machine.factors[i] @ machine.factors[j] for k, i in enumerate(at) for j in at[:k])
        total = 0.1 + sum(machine.weights[i] for i in at) + pairs
        assert abs(machine.score(np.array(terms, dtype=int)) - 1 / (1 + np.exp(-total))) < 1e-12


def test_repeated_rows_and_a_very_long_text(spark):
    """Made-up rows; a long text full of other words stays as it was judged without them."""
    given = ["grumpish fellow"] * 20 + ["kind fellow"] * 20 + ["kind " + " ".join(f"w{i}x" for i in range(50_000))]
    table = documents(spark, given)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] * 2, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_documents(table.unionByName(table), learn_toxicity(table, labels)).collect()}
    assert scores[0] > 0.5 > scores[20] and scores[40] < 0.5

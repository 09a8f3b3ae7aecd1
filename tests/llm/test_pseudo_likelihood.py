"""Pseudo-likelihood: gradients, and texts in order against the same words shuffled."""

import random

import numpy as np

from strandworks.llm import pseudo_likelihood as p
from strandworks.llm.words import Words


def small_network(seed=1):
    words = Words(["a b c d e f g h"])
    return p.Network(np.unique(words.hash), np.concatenate(([5.0], np.arange(8, 0, -1), np.zeros(p.EDGE - 9))), seed)


def test_probabilities_sum_to_one():
    network = small_network()
    around = np.tile(np.array([[1], [p.EDGE], [0], [3]]), p.EDGE)
    assert np.isclose(np.exp(network.batch(around, np.arange(p.EDGE))).sum(), 1, atol=1e-4)


def test_contexts_stay_within_a_text():
    network = small_network()
    around, ids = network.contexts(Words(["a B zz", None, "c"]))
    a, b, c = ids[0], ids[1], ids[3]
    assert ids[2] == p.UNKNOWN and a > 0
    assert around.T.tolist() == [[p.EDGE, p.EDGE, b, 0], [p.EDGE, a, 0, p.EDGE], [a, b, p.EDGE, p.EDGE], [p.EDGE] * 4] and c > 0


def test_step_follows_the_gradient():
    rng = np.random.default_rng(2)
    around, ids = rng.integers(0, 9, (4, 50)), rng.integers(0, 9, 50)
    network = small_network()
    network.weights = [w.astype(np.float64) for w in network.weights]
    before = [w.copy() for w in network.weights]
    network.steps = [np.full(w.shape, 1e12) for w in before]  # so large that the step is the gradient, scaled
    network.batch(around, ids, 1.0)
    slopes = [(a - b) * 1e6 for a, b in zip(before, network.weights)]
    for k, place in ((0, (1, 3, 2)), (1, (p.EDGE - 2, 0)), (1, (p.EDGE - 3, 5)), (2, (p.EDGE - 2,)), (2, (p.EDGE - 4,))):
        values = []
        for shift in (1e-4, -1e-4):
            network.weights = [w.copy() for w in before]
            network.weights[k][place] += shift
            values.append(-network.batch(around, ids).mean())
        assert np.isclose((values[0] - values[1]) / 2e-4, slopes[k][place], rtol=1e-2, atol=1e-5)


def test_frequent_words_are_few_forks_away():
    counts = np.array([1000, 1, 500, 2, 250, 3, 120])
    parent, right, odds = p.huffman(counts)
    forks = []
    for node in range(len(counts)):
        n = 0
        while node < len(parent) - 1:
            node, n = parent[node], n + 1
        forks.append(n)
    assert forks[0] == 1 and forks[2] == 2 and forks[4] == 3 and max(forks) == forks[1] == 6
    assert right.sum() == len(counts) - 1 == len(odds)
    network = p.Network(np.arange(1, 7, dtype=np.uint64), counts)
    network.weights[1][:] = 0  # only the biases are left, which give the words' shares
    shares = np.exp(network.batch(np.zeros((4, 7), int), np.arange(7)))
    assert np.allclose(shares, (counts + 1) / (counts + 1).sum(), atol=1e-5)


def test_order_matters(spark):
    """Invented sentences of a fixed pattern: held-out ones score above the same words shuffled."""
    rng = random.Random(3)
    kinds = [[f"{k}{i}" for i in range(6)] for k in "subj verb obj mark".split()]
    text = lambda n: [rng.choice(kinds[i % 4]) for i in range(n)]
    docs = [(i, " ".join(text(4000))) for i in range(150)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    network = p.train_network(frame, rate=0.2)
    held = [text(40) for _ in range(30)]
    shuffled = [rng.sample(t, len(t)) for t in held]
    rows = [(i, " ".join(t)) for i, t in enumerate(held + shuffled)] + [(100, None), (101, ""), (102, "?")]
    got = {r.doc_id: r for r in p.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert all(got[i].score > got[i + 30].score for i in range(30)) and np.mean([got[i].score for i in range(30)]) > -2.4
    assert [(got[i].n_words, got[i].log_likelihood, got[i].score) for i in (100, 101, 102)] == [(0, 0, None)] * 3


def test_rare_words_are_predicted_by_their_spelling(spark):
    """Made-up rare words: new ones of known syllables score above random letters, and repeated ones above both."""
    rng = random.Random(4)
    syllables = [a + b for a in "bdklmnrst" for b in "aeiou"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(4))
    often = [word() for _ in range(p.EDGE + 500)]
    docs = [(i, " ".join([word() for _ in range(300)] + often)) for i in range(200)]
    network = p.train_network(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert len(network.vocabulary) >= len(often)
    noise = lambda: "".join(rng.choice("bcdfghjklmnpqrstvwxzaeiou") for _ in range(8))
    held = [(0, " ".join(often[-50:])), (1, " ".join(word() for _ in range(50))), (2, " ".join(noise() for _ in range(50)))]
    got = {r.doc_id: r.score for r in p.score_documents(spark.createDataFrame(held, "doc_id long, text string"), network).collect()}
    assert got[0] > got[1] + 2 and got[1] > got[2] + 5


def test_spelling_sums_to_one():
    counts = np.random.default_rng(1).integers(0, 3, p.SIGNS ** 3)
    assert np.allclose(np.exp(p.Spelling(counts).logs.reshape(-1, p.SIGNS)).sum(axis=1), 1, atol=1e-3)
    words = Words(["ab", None, "zz AB ab"])
    scores = p.Spelling(counts).score(words)
    assert np.allclose(scores[[0, 2, 3]], scores[0]) and scores[1] != scores[0]


def test_empty_table(spark):
    assert p.pseudo_likelihood(spark.createDataFrame([], "doc_id long, text string")).collect() == []

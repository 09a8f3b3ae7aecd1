"""Masked pseudo-likelihood: how well a small network predicts each word from both sides.

The network sees the WINDOW words before and after a masked word, adds what each says at its place,
and predicts the word along a Huffman tree: at each fork it says how likely the word lies to the right.
Frequent words are few forks away, and the steps for a word hardly grow with the vocabulary. That holds
the most frequent words of the whole corpus and grows with it. The network predicts any other word as
"unknown", and a model of the spelling of all such words in the corpus then predicts its characters, so
that a rare word costs more than a frequent one, and gibberish more than a rare word. Every task trains a
copy of the network on all documents of its partition, from the same start, and the copies are
averaged by their numbers of words, in slices and groups of bounded size. A document's score is the sum of its
words' conditional log-probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace
from strandworks.llm.words import FOLD, Words, by_size

WINDOW, HIDDEN = 2, 16
#: The smallest vocabulary has room for EDGE ids.
UNKNOWN, EDGE = 0, 32 * 32
#: The vocabulary has (different words of the corpus) ** GROWTH words, or EDGE - 1 if that is more.
GROWTH = 2 / 3
BATCH, SCORED_AT_ONCE = 8_192, 32_768
#: Numbers in a slice of a network, and copies of a slice that are averaged at once.
SLICE, COPIES = 1 << 16, 64

#: Signs of a spelling: 0 is a word's edge, the others are the bytes of words.
SIGN = np.searchsorted(np.unique(FOLD), FOLD).astype(np.int64)
SIGNS = int(SIGN.max()) + 1


class Spelling:
    """Log-probability of each byte of a word, and of its end, after the two bytes before it."""

    def __init__(self, counts: np.ndarray, prior: float = 5.0):
        """counts: of every three signs in a row. Rare ones lean on the last two signs, and these on the last."""
        three = counts.reshape(SIGNS, SIGNS, SIGNS).astype(np.float64)
        two = three.sum(axis=0)
        one = (two.sum(axis=0) + 1) / (two.sum() + SIGNS)
        pairs = (two + prior * one) / (two.sum(axis=1, keepdims=True) + prior)
        self.logs = np.log((three + prior * pairs) / (three.sum(axis=2, keepdims=True) + prior)).astype(np.float32).ravel()

    @staticmethod
    def triples(words: Words) -> np.ndarray:
        """Number of the three signs that end at each byte; nothing before a word's start counts."""
        signs = np.concatenate(([0, 0], SIGN[words.folded]))
        return (np.where(signs[1:-1] == 0, 0, signs[:-2]) * SIGNS + signs[1:-1]) * SIGNS + signs[2:]

    def score(self, words: Words) -> np.ndarray:
        """Log-probability of every word's spelling."""
        sums = np.concatenate(([0.0], np.cumsum(self.logs[self.triples(words)], dtype=np.float64)))
        return sums[words.ends + 1] - sums[words.starts]


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent of every node, whether it lies to the right of it, and each fork's log-odds of going right.

    The leaves are 0 to len(counts) - 1, and the forks follow; the last one is the root.
    """
    n = len(counts)
    order = np.argsort(counts, kind="stable").tolist()
    weights = np.concatenate((counts + 1.0, np.zeros(n - 1))).tolist()
    parent, right = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool)
    leaf, fork, odds = 0, n, np.zeros(n - 1, np.float32)
    for new in range(n, 2 * n - 1):
        pair = []
        for _ in range(2):  # the lightest node is the next leaf or the oldest fork that is left
            if leaf < n and (fork == new or weights[order[leaf]] <= weights[fork]):
                pair.append(order[leaf])
                leaf += 1
            else:
                pair.append(fork)
                fork += 1
        weights[new] = weights[pair[0]] + weights[pair[1]]
        parent[pair], right[pair[1]] = new, True
        odds[new - n] = math.log(weights[pair[1]] / weights[pair[0]])
    return parent, right, odds


class Network:
    """Weights: `sides` (what a word says at each place), `forks` (of the tree) and their biases."""

    def __init__(self, vocabulary: np.ndarray, counts: np.ndarray, seed: int = 3):
        """vocabulary: hashes of the words from id 1 on; counts: of every id, the start of the biases."""
        rng = np.random.default_rng(seed)
        self.order = np.argsort(vocabulary)
        self.vocabulary = vocabulary[self.order]
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        #: The id behind the last word stands for what is beyond a text's ends.
        self.edge = len(counts)
        self.spelling: Spelling | None = None
        self.parent, self.right, odds = huffman(counts)
        self.weights = [draw(2 * WINDOW, self.edge + 1, HIDDEN), draw(self.edge - 1, HIDDEN), odds]
        self.steps = [np.full_like(w, 1e-3) for w in self.weights]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.order[at] + 1, UNKNOWN)

    def contexts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(2 * WINDOW, words) ids around each word, `edge` beyond the text's ends, and the words' ids."""
        ids = self.ids(words.hash)
        padded, text = np.full(len(ids) + 2 * WINDOW, self.edge), np.full(len(ids) + 2 * WINDOW, -1)
        padded[WINDOW:-WINDOW], text[WINDOW:-WINDOW] = ids, words.text
        shifts = [s for s in range(2 * WINDOW + 1) if s != WINDOW]
        return np.stack([np.where(text[s:s + len(ids)] == words.text, padded[s:s + len(ids)], self.edge) for s in shifts]), ids

    def batch(self, around: np.ndarray, ids: np.ndarray, learn: float = 0.0) -> np.ndarray:
        """Conditional log-probability of each word; with learn, also one step of Adagrad."""
        sides, forks, bias = self.weights
        hidden = np.tanh(sum(sides[k].take(a, axis=0) for k, a in enumerate(around)))
        logs, back, passed = np.zeros(len(ids), hidden.dtype), np.zeros_like(hidden), []
        words, node = np.arange(len(ids)), ids
        while len(words := words[node < len(self.parent) - 1]):
            node = node[node < len(self.parent) - 1]
            right, node = self.right.take(node), self.parent.take(node)
            fork, seen = node - self.edge, hidden.take(words, axis=0)
            weight = forks.take(fork, axis=0)
            score = np.einsum("ij,ij->i", weight, seen) + bias.take(fork)
            odds = np.exp(-np.abs(score))
            logs[words] -= np.log1p(odds) + np.where(right == (score > 0), 0, np.abs(score))
            if learn:
                error = (np.where(score > 0, 1, odds) / (1 + odds) - right) / len(ids)
                weight *= error[:, None]
                back[words] += weight
                passed.append((fork, error, words))
        if learn and passed:
            fork, error, words = (np.concatenate(p) for p in zip(*passed))
            order = np.argsort(fork)
            fork, error = fork.take(order), error.take(order)
            gradient = hidden.take(words.take(order), axis=0)
            gradient *= error[:, None]
            self._step(self.weights[1], self.steps[1], fork, gradient, learn)
            self._step(bias, self.steps[2], fork, error, learn)
            back *= 1 - hidden * hidden
            for k, a in enumerate(around):
                order = np.argsort(a)
                self._step(sides[k], self.steps[0][k], a.take(order), back.take(order, axis=0), learn)
        return logs

    @staticmethod
    def _step(weight: np.ndarray, step: np.ndarray, rows: np.ndarray, gradient: np.ndarray, learn: float) -> None:
        """Change the rows of a weight that a batch used; rows are sorted and may repeat."""
        first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        total, rows = np.add.reduceat(gradient, first, axis=0), rows[first]
        size = step[rows] + total * total
        step[rows] = size
        weight[rows] -= learn * total / np.sqrt(size)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> None:
        at = np.cumsum([0, *(w.size for w in self.weights)])
        self.weights = [flat[a:b].reshape(w.shape).astype(np.float32) for a, b, w in zip(at, at[1:], self.weights)]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all documents; word is the words' hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            found, n = np.unique(Words(batch.column(0).to_pylist()).hash.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the vocabulary, most frequent first, and the counts of "unknown" and of these words.

    Words with the same count are all in or all out.
    """
    levels = sorted(((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    room = max(EDGE - 1, int(sum(words for _, words in levels) ** GROWTH))
    least, held = 1 << 62, 0
    for n, words in levels:
        held += words
        if held > room:
            break
        least = n
    top = sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word))
    known = np.array([r.n for r in top], float)
    return np.array([r.word for r in top], np.int64).view(np.uint64), np.concatenate(([sum(n * words for n, words in levels) - known.sum()], known))


def learn_spelling(docs: DataFrame, network: Network) -> Spelling:
    """Spelling of all words of all documents that aren't in the network's vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(network.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIGNS ** 3, np.int64)
        for batch in by_size(batches, 0):
            words = Words(batch.column(0).to_pylist())
            rare = ~np.isin(words.hash, shared.value)
            change = np.zeros(len(words.folded) + 1, np.int8)
            change[words.starts[rare]] += 1
            change[words.ends[rare] + 1] -= 1
            total += np.bincount(Spelling.triples(words)[np.cumsum(change[:-1], dtype=np.int8) > 0], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["signs", "n"])

    rows = docs.select("text").mapInArrow(run, "signs long, n long").groupBy("signs").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SIGNS ** 3)
    counts[rows.column("signs").to_numpy()] = rows.column("n").to_numpy()
    return Spelling(counts)


def train_network(docs: DataFrame, rate: float = 0.05) -> Network:
    """Train on every word of every document."""
    space = Workspace(docs.sparkSession)
    vocabulary, known = frequent_words(space.save(count_words(docs), "word-counts"))
    start = Network(vocabulary, np.concatenate((known, np.zeros(max(0, EDGE - len(known))))))
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.__new__(Network), 0
        network.__dict__.update(shared.value.__dict__, weights=[w.copy() for w in shared.value.weights], steps=[s.copy() for s in shared.value.steps])
        rng = np.random.default_rng(5)
        for batch in by_size(batches, 0):
            around, ids = network.contexts(Words(batch.column(0).to_pylist()))
            mixed = rng.permutation(len(ids))
            for at in range(0, len(ids), BATCH):
                part = mixed[at:at + BATCH]
                network.batch(around[:, part], ids[part], rate)
            seen += len(ids)
        if seen:
            flat, part = network.flat().astype(np.float32), TaskContext.get().partitionId()
            for at in range(0, len(flat), SLICE):
                yield pa.RecordBatch.from_arrays([pa.array([at // SLICE], pa.int64()), pa.array([part], pa.int64()), pa.array([seen], pa.int64()),
                                                  pa.array([flat[at:at + SLICE]], pa.list_(pa.float32()))], ["slice", "part", "seen", "weights"])

    def average(copies: pd.DataFrame) -> pd.DataFrame:
        seen = copies["seen"].to_numpy()
        mean = sum(w * (n / seen.sum()) for w, n in zip(copies["weights"], seen))
        return pd.DataFrame({"slice": copies["slice"][:1], "part": [int(copies["part"].min()) // COPIES], "seen": [seen.sum()], "weights": [mean]})

    schema = "slice long, part long, seen long, weights array<float>"
    copies = space.save(docs.select("text").mapInArrow(run, schema), "networks")
    while (last := copies.agg(F.max("part")).first()[0]) is not None and last > 0:
        copies = space.save(copies.groupBy("slice", F.expr(f"part div {COPIES}")).applyInPandas(average, schema), "networks")
    slices = copies.orderBy("slice").select("weights").toArrow().column(0).combine_chunks()
    if len(slices):
        start.load(slices.flatten().to_numpy())
        start.spelling = learn_spelling(docs, start)
    return start


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, log_likelihood (sum over the words), n_words and score (mean per word) of every document.

    Null and empty texts, and texts without words, have 0 words, log_likelihood 0 and a null score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            words = Words(batch.column(1).to_pylist())
            around, ids = shared.value.contexts(words)
            logs = np.concatenate([np.zeros(0), *(shared.value.batch(around[:, at:at + SCORED_AT_ONCE], ids[at:at + SCORED_AT_ONCE]) for at in range(0, len(ids), SCORED_AT_ONCE))])
            if len(ids):
                logs += np.where(ids == UNKNOWN, shared.value.spelling.score(words), 0)
            sums = np.bincount(words.text, logs, len(words.counts))
            mean = sums / np.maximum(words.counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums), pa.array(words.counts), pa.array(mean, mask=words.counts == 0)],
                                             ["doc_id", "log_likelihood", "n_words", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, log_likelihood double, n_words long, score double")


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train on the documents and score them. Needs doc_id and text; other columns are ignored."""
    return score_documents(docs, train_network(docs))

"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, accents and look-alike letters to plain Latin letters, digits
and signs that stand for letters to those letters. The lexicon holds word stems and whole words
with their log odds between toxic and clean documents; an Aho-Corasick automaton finds them at the
starts of words. Exception phrases, a lexicon word with a neighbour as clean documents use it, don't
count. The summed weights are normalised by a power of the text's length, fitted with the scale.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace
from strandworks.llm.words import by_size

#: Letters of other alphabets that look like Latin ones, and signs written in their place.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ӏ": "l", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ß": "ss", "ø": "o", "ł": "l", "đ": "d",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "​": "", "‍": "", "­": "",
}
FOLDS = {i: b for i in [*range(0xC0, 0x250), *range(0xFF21, 0xFF5B)]
         if (b := unicodedata.normalize("NFKD", chr(i).lower())[0]) != chr(i) and b.isascii()} | {ord(k): v for k, v in LOOKALIKES.items()}
LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)


def fold(text: str | None) -> list[str]:
    """Words of a text after folding."""
    return LETTERS.findall((text or "").lower().translate(FOLDS))


def terms(word: str) -> list[str]:
    """Lexicon entries that a word can match: its stems, and itself with a space behind."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + " "]


@dataclass
class Lexicon:
    """Weights of terms, exception phrases (two words), and the fitted scale of the score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float, float] = (-4.0, 0.0, 0.0, 0.0)
    _automaton: ahocorasick.Automaton | None = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def matches(self, words: list[str]) -> Iterator[tuple[str, str, str]]:
        """(heaviest term, phrase with the word before, phrase with the word after) of each word matched."""
        if not self.weights:
            return
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term in self.weights:
                self._automaton.add_word(" " + term, term)
            self._automaton.make_automaton()
        text = f" {' '.join(words)} "
        best: dict[int, str] = {}
        for end, term in self._automaton.iter(text):
            start = end - len(term) + 1
            best[start] = max(term, best.get(start, term), key=self.weights.__getitem__)
        for start, term in best.items():
            end = text.index(" ", start)
            before, after = text.rfind(" ", 0, max(0, start - 1)) + 1, text.find(" ", end + 1)
            yield term, text[before:end], text[start:after if after > 0 else end]

    def counted(self, words: list[str]) -> list[str]:
        """Terms of the matches that no exception phrase covers."""
        return [term for term, before, after in self.matches(words) if before not in self.exceptions and after not in self.exceptions]

    def features(self, text: str | None) -> tuple[float, int]:
        """Summed weight of the matches that no exception covers, and the number of words."""
        words = fold(text)
        return sum(self.weights[term] for term in self.counted(words)), len(words)

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_inputs(weight, words) @ np.array(self.scale)))


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """1, whether anything matched, and the logs of weight and length where something did."""
    hit = weight > 0
    return np.stack([np.ones(len(hit)), hit, np.log(np.where(hit, weight, 1)), np.where(hit, np.log1p(words), 0)], axis=1)


def _sums(rows: DataFrame, count, out: str, keys: list[str], value: str) -> DataFrame:
    """Sum what `count(text, toxic) -> iterable of keys` gives, first within each batch."""
    fields = pa.schema([pa.field(k, pa.string()) for k in keys] + [pa.field("toxic", pa.int32()), pa.field(value, pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0, 1 << 20):  # each word may give a dozen keys
            seen: Counter = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen.update((*key, toxic) for key in count(text, toxic))
            columns = [*zip(*seen)] or [()] * (len(keys) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, list(seen.values())], fields)], schema=fields)

    return rows.select("text", "toxic").mapInArrow(run, out)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, size: int = 2_000, least_contexts: int = 5,
                  least_weight: float = 2.0) -> Lexicon:
    """Fit a lexicon on at most max_rows labelled documents, chosen by a hash of doc_id.

    A term needs least_contexts different words before it in toxic documents, so that copies of one
    toxic text don't make all its words toxic. Without toxic documents the lexicon is empty.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(max_rows))
    space = Workspace(docs.sparkSession)
    train = space.save(docs.select(F.col("doc_id").alias("id"), "text").where("text is not null").join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled")
    total = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    if not total.get(1):
        return Lexicon({})

    def contexts(text, _):
        words = fold(text)
        return {(term, before) for before, word in zip(["", *words], words) for term in terms(word)}

    toxic = (_sums(train.where("toxic = 1"), contexts, "term string, before string, toxic int, n long", ["term", "before"], "n")
             .groupBy("term").agg(F.count_distinct("before").alias("contexts")).where(F.col("contexts") >= least_contexts))
    toxic = space.save(toxic, "toxic-terms")

    def documents(text, _):
        return {(term,) for word in set(fold(text)) for term in terms(word)}

    # First every term that toxic documents prefer, so that exception phrases are found; then their weights without these.
    first = _log_odds(_sums(train, documents, "term string, toxic int, n long", ["term"], "n").join(toxic, "term", "left_semi"), total)
    lexicon = Lexicon({r.term: r.weight for r in first.where("weight >= 1").orderBy(F.desc("bad"), "term").limit(size).collect()})

    def phrases(text, _):
        return {(p,) for _, before, after in lexicon.matches(fold(text)) for p in (before, after) if " " in p.strip()}

    used = (_sums(train, phrases, "phrase string, toxic int, n long", ["phrase"], "n").groupBy("phrase")
            .agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"), F.sum("n").alias("n")))
    lexicon.exceptions = {r.phrase for r in used.where("good >= 3 and good >= 0.9 * n").orderBy(F.desc("good"), "phrase").limit(size).collect()}

    def counted(text, _):
        return {(term,) for term in lexicon.counted(fold(text))}

    rows = _log_odds(_sums(train, counted, "term string, toxic int, n long", ["term"], "n"), total).where(F.col("weight") >= least_weight).collect()
    lexicon = Lexicon({r.term: r.weight for r in rows}, lexicon.exceptions)
    lexicon.scale = _fit(train, lexicon)
    space.drop(toxic)
    space.drop(train)
    return lexicon


def _log_odds(counts: DataFrame, total: dict[int, int]) -> DataFrame:
    """(term, bad, weight) from the numbers of toxic and clean documents with each term.

    The weight is the log odds less their standard error, so that a few documents alone prove little.
    """
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / (total[1] + 1)) - F.log(good / (total.get(0, 0) + 1)) - F.sqrt(1 / bad + 1 / good)
    return counts.groupBy("term").agg(of(1).alias("bad"), of(0).alias("good")).select("term", "bad", weight.alias("weight"))


def _fit(train: DataFrame, lexicon: Lexicon) -> tuple:
    """Logistic regression of the label on weight and length, over counts on a grid of their logs."""
    def cells(text, _):
        weight, words = lexicon.features(text)
        return [(str(round(4 * np.log(weight)) / 4 if weight > 0 else None), str(round(2 * np.log1p(words)) / 2))]

    grid = (_sums(train, cells, "weight string, words string, toxic int, n long", ["weight", "words"], "n")
            .groupBy("weight", "words", "toxic").agg(F.sum("n").alias("n")).collect())
    x = _inputs(np.array([0.0 if r.weight == "None" else np.exp(float(r.weight)) for r in grid]), np.expm1([float(r.words) for r in grid]))
    y, n, beta, ridge = np.array([r.toxic for r in grid], float), np.array([r.n for r in grid], float), np.zeros(4), np.diag([0.1, 0.1, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (n * (y - p)) - ridge @ beta)
        beta += step * min(1, 2 / max(1e-9, np.abs(step).max()))
    return tuple(beta.tolist())


def toxicity_column(spark: SparkSession, lexicon: Lexicon, text: str = "text") -> Column:
    """A column with the score of a text, the weight that it matched and its number of words."""
    shared = spark.sparkContext.broadcast(lexicon)

    def run(texts: pd.Series) -> pd.DataFrame:
        found = np.array([shared.value.features(t) for t in texts], float).reshape(-1, 2)
        return pd.DataFrame({"score": shared.value.score(found[:, 0], found[:, 1]), "weight": found[:, 0], "n_words": found[:, 1].astype(np.int64)})

    return F.pandas_udf(run, "score double, weight double, n_words long")(F.col(text))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def judge_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5), weight, n_words.

    Labels of held-out documents aren't read. Only the text enters a score. Every row of docs gives
    one row; null and empty texts get the score of a text without any match.
    """
    lexicon = learn_lexicon(docs, labels.where(~held_out()), **options)
    found = docs.select(F.col("doc_id").cast("long"), toxicity_column(docs.sparkSession, lexicon).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.weight", "found.n_words")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The documents whose score is below the threshold, with all their columns."""
    lexicon = learn_lexicon(docs, labels.where(~held_out()), **options)
    return docs.where(toxicity_column(docs.sparkSession, lexicon)["score"] < threshold)

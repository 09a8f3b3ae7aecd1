"""Phrases: words that stand together more often than their own frequency explains.

Texts are cut into pieces at punctuation and line breaks, and pieces into words. Every frequent word gets
a number, so that a phrase of up to four words is one number of fixed width; each task counts the phrases
of its texts in quotient filters (`quotient_filter`), one for each range of permuted numbers, and filters
of the same range are merged. All counts are exact and per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandworks.llm import quotient_filter as qf
from strandworks.llm.tables import Workspace
from strandworks.llm.words import by_size

LONGEST = 4
#: What a byte is: 0 ends a piece, 1 ends a word, 2 belongs to a word.
ROLE = np.full(256, 2, np.uint8)
ROLE[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 0
ROLE[np.frombuffer(b" \t", np.uint8)] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Texts of so many bytes share one list of words; phrases counted before their filters are written; phrases of a merged range.
CHUNK_BYTES, PHRASES_AT_ONCE, RANGE_PHRASES = 32 << 20, 2_000_000, 2_000_000


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, in order, and whether each is the first of its piece."""
    buffer = np.frombuffer(b"\n".join(b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts), np.uint8)
    role = ROLE[buffer]
    inside = np.concatenate(([False], role == 2, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    breaks = np.searchsorted(np.flatnonzero(role == 0), starts)
    first = np.ones(len(starts), bool)
    first[1:] = np.diff(breaks) > 0
    letters = LOWER[buffer[role == 2]]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]), first


def number_words(docs: DataFrame) -> DataFrame:
    """Texts as numbers: (chunk, lang, words, counts, codes) with the chunk's different words and, in codes,
    the place in that list of each word in the text, times two, plus one where a piece starts."""
    def chunk(number: int, lang: str, parts: list) -> pa.RecordBatch:
        words = pa.chunked_array([p[0] for p in parts]).combine_chunks().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        counts = np.bincount(codes, minlength=len(words.dictionary))
        stored = (codes * 2 + np.concatenate([p[1] for p in parts])).astype("<u4").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([lang], pa.string()),
                                           pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary.cast(pa.binary()).cast(pa.string())),
                                           pa.ListArray.from_arrays([0, len(counts)], pa.array(counts, pa.int64())), pa.array([stored], pa.binary())],
                                          ["chunk", "lang", "words", "counts", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}
        number = TaskContext.get().partitionId() << 32
        for batch in by_size(batches, 1):
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in pd.unique(langs):
                words, first = split_words(batch.column(1).filter(pa.array(langs == lang)).to_pylist())
                if len(words):
                    held.setdefault(lang, []).append((words, first))
                    sizes[lang] = sizes.get(lang, 0) + words.nbytes
            while sum(sizes.values()) > CHUNK_BYTES:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield chunk(number, largest, held.pop(largest))
                number += 1
        for lang, parts in held.items():
            yield chunk(number, lang, parts)
            number += 1

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "chunk long, lang string, words array<string>, counts array<long>, codes binary")


def count_phrases(chunks: DataFrame, ids: DataFrame, total: int, widest: int, least: int) -> DataFrame:
    """(lang, ids, n) of all phrases of 2 to LONGEST words that occur at least `least` times.

    ids: (chunk, places, ids) with the numbers of a chunk's frequent words; total: how often frequent words
    occur; widest: the largest number.
    """
    word_bits = max(16, int(widest).bit_length())
    bits = 2 * word_bits
    shard_bits = min(word_bits, max(4, (total * (LONGEST - 1) // RANGE_PHRASES).bit_length()))

    def filters(lang: str, phrases: list) -> pa.RecordBatch:
        left, right, counts = qf.count(*qf.permute(*(np.concatenate(p) for p in zip(*phrases)), bits))
        shards, starts = np.unique(left >> np.uint64(bits - shard_bits), return_index=True)
        packed = [qf.pack(left[a:b], right[a:b], counts[a:b], bits, shard_bits) for a, b in zip(starts, np.append(starts[1:], len(left)))]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(packed), pa.string()), pa.array(shards.astype(np.int64)), pa.array(packed, pa.binary())], ["lang", "shard", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(word_bits)
        for batch in batches:
            for lang, codes, places, numbers in zip(*(batch.column(i) for i in range(4))):
                codes = np.frombuffer(codes.as_buffer(), "<u4")
                known = np.zeros(int(codes.max() >> 1) + 1, np.uint64)
                known[places.values.to_numpy()] = numbers.values.to_numpy()
                held, size = [], 0
                for at in range(0, len(codes), PHRASES_AT_ONCE // 4):
                    part = codes[at:at + PHRASES_AT_ONCE // 4 + LONGEST - 1]
                    word, first = known[part >> 1], (part & 1).astype(bool)
                    starts = len(codes[at:at + PHRASES_AT_ONCE // 4])
                    whole, packed = word > 0, [word << shift, np.zeros(len(word), np.uint64)]
                    for n in range(1, LONGEST):
                        follows = np.zeros(len(word), bool)
                        follows[:len(word) - n] = (word[n:] > 0) & ~first[n:]
                        whole = whole & follows
                        after = np.zeros(len(word), np.uint64)
                        after[:len(word) - n] = word[n:]
                        packed[n // 2] = packed[n // 2] | (after << shift if n % 2 == 0 else after)
                        found = np.flatnonzero(whole[:starts])
                        held.append((packed[0][found], packed[1][found]))
                        size += len(found)
                    if size >= PHRASES_AT_ONCE:
                        yield filters(lang.as_py(), held)
                        held, size = [], 0
                if size:
                    yield filters(lang.as_py(), held)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        left, right, counts = qf.merge(rows.column("filter").to_pylist(), key[1].as_py(), bits, shard_bits)
        often = counts >= least
        left, right = qf.restore(left[often], right[often], bits)
        low = np.uint64(2**word_bits - 1)
        words = np.stack([left >> np.uint64(word_bits), left & low, right >> np.uint64(word_bits), right & low], axis=1).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum((words > 0).sum(axis=1))))
        return pa.table([pa.array([key[0].as_py()] * len(words), pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[words > 0])),
                         pa.array(counts[often])], ["lang", "ids", "n"])

    coded = chunks.select("chunk", "lang", "codes").join(ids, "chunk").select("lang", "codes", "places", "ids")
    return coded.mapInArrow(run, "lang string, shard long, filter binary").groupBy("lang", "shard").applyInArrow(merge, "lang string, ids array<long>, n long")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Add l, r and score: the lowest score of all cuts into a first and a second part, 2,000,000 * n / (l + r).

    phrases has (lang, ids, n) of all frequent phrases and single words. Phrases that lie inside a longer one
    with at least 80% of their count are left out.
    """
    longer = phrases.where("size(ids) > 1")
    cuts = longer.select("lang", "ids", "n", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(ids, 1, k)").alias("before"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("after"))
    for part, name in (("before", "l"), ("after", "r")):
        cuts = cuts.join(phrases.select(F.col("ids").alias(part), F.col("n").alias(name)), part)
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "ids", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    spans = "flatten(transform(sequence(2, size(ids) - 1), w -> transform(sequence(1, size(ids) - w + 1), at -> slice(ids, at, w))))"
    inside = longer.where("size(ids) > 2").select(F.explode(F.expr(spans)).alias("ids"), F.col("n").alias("around")).groupBy("ids").agg(F.max("around").alias("around"))
    kept = scored.join(inside, "ids", "left").where("around is null or cast(around as decimal(20, 0)) * 100 < cast(n as decimal(20, 0)) * 80")
    return kept.select("lang", "ids", "n", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and its two parts, n all words of the language. Needs lang and text; a null
    lang is "und", a null or empty text has no words, and other columns are ignored. Repeated rows count
    as often as they occur. Ties go to the more frequent phrase, then to the first in byte order.
    """
    space = Workspace(docs.sparkSession)
    chunks = space.save(number_words(docs), "word-codes")
    each = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    each = each.select("chunk", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counts = each.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    sizes = space.save(counts.groupBy("lang").agg(F.sum("n").alias("total")), "language-sizes")
    buckets = 1024
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    words = space.save(counts.where(F.col("n") >= least).withColumn("bucket", bucket).withColumn("id", place * buckets + F.col("bucket")).drop("bucket"), "frequent-words")
    total, widest = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first()
    ids = each.select("chunk", "lang", "place", "word").join(words.select("lang", "word", "id"), ["lang", "word"])
    ids = ids.groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("found")).select("chunk", F.col("found.place").alias("places"), F.col("found.id").alias("ids"))
    phrases = count_phrases(chunks, ids, total, widest, least).union(words.select("lang", F.array("id"), "n"))
    scored = score_phrases(space.save(phrases, "phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    best = scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    spelled = best.select("lang", "ids", "n", "l", "r", "score", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "ids", "n", "l", "r", "score").agg(F.array_join(F.expr("array_sort(collect_list(struct(at, word))).word"), " ").alias("phrase"))
    spelled = spelled.withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("n"), "phrase")).cast("long")).where(F.col("rank") <= top)
    return spelled.join(sizes, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")

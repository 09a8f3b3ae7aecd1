"""Benchmark passages inside training documents, found with suffix arrays of the documents.

Each batch of documents, of a few megabytes, is a shard. Only stretches of words that all occur in the benchmark, and
that are as long as its shortest window, can hold a match; a suffix array orders the suffixes of
these stretches. Every suffix of every benchmark text is then narrowed down by binary search, one
word deeper at a time: the range that is left at a window's length holds all places of that window.
Longest verbatim matches come from a second suffix array, over what has matched on both sides: the
longest match of a place is with one of the two benchmark suffixes next to it. Time grows with the
length of a match, not with its square.

The benchmark is a stated set of texts that all documents are searched for. It is sent to the tasks
in blocks of at most BLOCK_BYTES of text; each further block is another pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace, limit_batches
from strandworks.llm.words import Words, by_size

BLOCK_BYTES = 64 << 20
GAP = -1


class BenchmarkIndex:
    """Word codes of the benchmark texts, one after the other with a gap behind each."""

    def __init__(self, items: list[tuple], window: int):
        self.ids = [None if i is None else str(i) for i, _ in items]
        words = Words([t for _, t in items])
        self.vocabulary, codes = np.unique(words.hash, return_inverse=True)
        places = np.arange(len(codes)) + words.text
        self.tokens = np.full(len(codes) + len(items) + 1, GAP, np.int64)
        self.tokens[places] = codes
        lengths = words.counts
        self.window = window
        self.shortest = int(np.minimum(lengths[lengths > 0], window).min(initial=window))
        # The suffixes that start a window, the window's length, and the item that each belongs to.
        own = np.minimum(lengths, window)[words.text]
        within = np.arange(len(codes)) - (np.cumsum(lengths) - lengths)[words.text]
        starts = within + own <= lengths[words.text]
        self.starts, self.widths, self.items = places[starts], own[starts], words.text[starts]
        self.widest = int(self.widths.max(initial=0))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.full(len(hashes), GAP, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, GAP)


class Shard:
    """Suffix array over the stretches of benchmark words in a batch of documents."""

    def __init__(self, words: Words, index: BenchmarkIndex):
        codes = index.codes(words.hash)
        known = codes != GAP
        breaks = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (words.text[1:] != words.text[:-1]), [True]))) if len(codes) else np.zeros(1, np.int64)
        first, size = breaks[:-1], np.diff(breaks)
        keep = known[first] & (size >= index.shortest) if len(first) else np.zeros(0, bool)
        first, size = first[keep], size[keep]
        stretch = np.repeat(np.arange(len(size)), size)
        #: place: the word in the batch at each place of tokens, where tokens isn't a gap.
        self.place = spread(first, size)
        at = np.arange(len(self.place)) + stretch
        self.tokens = np.full(len(self.place) + len(size) + 1, GAP, np.int64)
        self.tokens[at] = codes[self.place]
        self.word = np.zeros(len(self.tokens), np.int64)
        self.word[at] = self.place
        self.suffixes = self._sort(at, index.widest)

    def _sort(self, at: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes in the order of their first `depth` words, by doubling the words compared."""
        rank, width = self.tokens + 1, 1
        while width < depth and len(at):
            after = np.zeros_like(rank)
            after[:-width] = rank[width:]
            _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            width *= 2
        return at[np.argsort(rank[at], kind="stable")]

    def search(self, index: BenchmarkIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Narrow every window's suffix word by word: (width, windows of that width found, low, high)."""
        query = np.arange(len(index.starts))
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.suffixes), np.int64)
        for depth in range(index.widest):
            wanted = index.tokens[index.starts[query] + depth]
            low, high = self._bound(wanted, depth, low, high, "left"), self._bound(wanted, depth, low, high, "right")
            done = (low < high) & (index.widths[query] == depth + 1)
            if done.any():
                yield depth + 1, query[done], low[done], high[done]
            left = (low < high) & ~done
            query, low, high = query[left], low[left], high[left]
            if not len(query):
                return

    def _bound(self, wanted: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, side: str) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = self.tokens[np.minimum(self.suffixes[np.minimum(middle, len(self.suffixes) - 1)] + depth, len(self.tokens) - 1)]
            right = open_ & ((found < wanted) if side == "left" else (found <= wanted))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... size[i] numbers for every i."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _stretches(starts: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and size of the stretches that windows at sorted, neighbouring starts of one text make up."""
    first = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(texts) != 0))))
    return starts[first], np.diff(np.append(first, len(starts))) + window - 1


def longest_matches(words: Words, index: BenchmarkIndex, places: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, length, item, word) of each text's longest match, the first one if several are as long.

    places are the words at which a full window starts, windows the benchmark's windows that occur there.
    """
    sides = [_stretches(index.starts[windows], index.items[windows], index.window), _stretches(places, words.text[places], index.window)]
    sizes = np.concatenate([size for _, size in sides])
    own = np.concatenate([spread(*side) for side in sides])
    n_benchmark = int(sides[0][1].sum())
    codes = np.concatenate([index.tokens[own[:n_benchmark]], index.codes(words.hash[own[n_benchmark:]])])
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(own)) + stretch
    # No two stretches end with the same code, so that a match never runs past an end.
    tokens = np.empty(len(own) + len(sizes), np.int64)
    tokens[np.cumsum(sizes) + np.arange(len(sizes))] = -1 - np.arange(len(sizes))
    tokens[at] = codes
    rank = np.unique(tokens, return_inverse=True)[1]
    levels = [rank.astype(np.int32)]  # levels[k]: order of the 2 ** k words from each place on
    while rank.max() + 1 < len(rank):
        after = np.zeros_like(rank)
        after[:-(1 << len(levels) - 1)] = rank[1 << len(levels) - 1:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        levels.append(rank.astype(np.int32))
    order = at[np.argsort(rank[at])]
    source = np.full(len(tokens), -1)
    source[at] = own
    from_benchmark = np.zeros(len(tokens), bool)
    from_benchmark[at[:n_benchmark]] = True
    near, n = np.arange(len(order)), len(order)
    before = np.maximum.accumulate(np.where(from_benchmark[order], near, -1))
    behind = np.minimum.accumulate(np.where(from_benchmark[order], near, n)[::-1])[::-1]
    mine = np.flatnonzero(~from_benchmark[order])
    found = []
    for other in (before[mine], behind[mine]):
        some = (other >= 0) & (other < n)
        a, b = order[mine[some]], order[other[some]]
        length = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
        found.append(np.stack([words.text[source[a]], -length, source[a], source[b]]))
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort(rows[::-1])]
    for text, length, word, start in rows[:, np.unique(rows[0], return_index=True)[1]].T.tolist():
        yield text, -length, int(index.items[np.searchsorted(index.starts, start)]), word


def find_passages(texts: list[str | None], index: BenchmarkIndex) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[int]], list[tuple]]:
    """For each text: number of words, hit stretches as (first word, words), items found, longest match.

    The longest match is (words, item, first word in the text) or None.
    """
    words = Words(texts)
    shard = Shard(words, index)
    first_word = np.cumsum(words.counts) - words.counts
    cover = np.zeros(len(words.text) + 1, np.int64)
    items: list[set[int]] = [set() for _ in texts]
    longest: list[tuple | None] = [None] * len(texts)
    for width, query, low, high in shard.search(index):
        # Ranges are the same for windows with the same words; each is laid out once.
        ranges, same = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
        places = shard.word[shard.suffixes[spread(ranges[0], ranges[1] - ranges[0])]]
        owner = np.repeat(np.arange(ranges.shape[1]), ranges[1] - ranges[0])
        found, at = np.unique(np.stack([owner, words.text[places]]), axis=1, return_index=True)
        np.add.at(cover, places, 1)
        np.add.at(cover, places + width, -1)
        sources: dict[int, set[int]] = {}
        for r, i in zip(same.ravel().tolist(), index.items[query].tolist()):
            sources.setdefault(r, set()).add(i)
        for r, t, p in zip(*found.tolist(), places[at].tolist()):
            items[t] |= sources[r]
            longest[t] = (width, min(sources[r]), p - int(first_word[t]))
        if width == index.window:  # shorter windows are whole items
            for t, length, item, p in longest_matches(words, index, np.sort(places), np.sort(query)):
                longest[t] = (length, item, p - int(first_word[t]))
    hit = np.concatenate(([False], np.cumsum(cover[:-1]) > 0, [False]))
    owner = np.concatenate(([-1], words.text, [-1]))
    change = np.flatnonzero((hit[1:] != hit[:-1]) | (hit[1:] & (owner[1:] != owner[:-1])))
    starts = [c for c in change.tolist() if hit[c + 1]]
    ends = [c for c in change.tolist() if hit[c]]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for s, e in zip(starts, ends):
        t = int(words.text[s])
        spans[t].append((s - int(first_word[t]), e - s))
    return words.counts, spans, items, longest


SPAN = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
MATCH = pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])


def _scan(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """Hits of one block of the benchmark; docs has _row, doc_id and text."""
    index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in by_size(batches, 2):
            counts, spans, found, longest = find_passages(batch.column(2).to_pylist(), own)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                pa.array([[{"first_word": a, "n_words": n} for a, n in s] for s in spans], pa.list_(SPAN)),
                pa.array([sorted({own.ids[i] for i in f} - {None}) for f in found], pa.list_(pa.string())),
                pa.array([m and {"item_id": own.ids[m[1]], "first_word": m[2], "n_words": m[0]} for m in longest], MATCH),
            ], ["_row", "doc_id", "n_words", "spans", "items", "longest"])

    return docs.select("_row", "doc_id", "text").mapInArrow(
        run, f"_row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, spans array<struct<first_word: long, n_words: long>>, items array<string>,"
             " longest struct<item_id: string, first_word: long, n_words: long>")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Where the documents repeat passages of the benchmark.

    Both texts are compared as words: digits, letters with A-Z as a-z, and characters beyond ASCII.
    A window is `window` words in a row of one benchmark text, or the whole text if it is shorter.
    Returns one row per row of docs, also where ids are null or repeated: doc_id, n_words, spans (the stretches of words inside any window's
    occurrence), items (ids, as sorted strings, of the benchmark texts with such a window) and longest
    (the longest verbatim match: its item, first word and length; null without one).

    Null or empty texts have no words and no spans; benchmark rows without words match nothing, and
    rows without item_id count for spans but aren't listed. Rows with one item_id are one item.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    if (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) > BLOCK_BYTES:
        docs = Workspace(docs.sparkSession).save(docs, "numbered-documents")  # every pass must see the same numbers
    scans = [_scan(docs, block, window) for block in _blocks(benchmark)]
    if len(scans) == 1:
        return scans[0].drop("_row")
    rows = scans[0]
    for more in scans[1:]:
        rows = rows.unionByName(more)
    merged = rows.groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max_by("longest", "longest.n_words").alias("longest")).drop("_row")
    return merged.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<first_word: bigint, n_words: bigint>>), (done, s) ->
          case when size(done) > 0 and s.first_word <= element_at(done, -1).first_word + element_at(done, -1).n_words
               then concat(slice(done, 1, size(done) - 1), array(named_struct('first_word', element_at(done, -1).first_word, 'n_words',
                    greatest(element_at(done, -1).n_words, s.first_word + s.n_words - element_at(done, -1).first_word))))
               else concat(done, array(s)) end)"""))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """`benchmark_passages` with n_hit (words inside spans) and contaminated: n_hit is at least
    least_share of the document's words, and not 0."""
    found = benchmark_passages(docs, benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["n_words"])
    per_word = round(1 / least_share)
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr(f"n_hit > 0 and {per_word} * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """The documents that aren't contaminated, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated; rows with null texts stay.
    """
    key = F.sha2("text", 256)
    bad = contamination(docs.select(key.alias("doc_id"), "text"), benchmark, window, least_share).where("contaminated")
    bad = Workspace(docs.sparkSession).save(bad.select(F.col("doc_id").alias("_bad")).distinct(), "contaminated")
    return docs.join(bad, key == F.col("_bad"), "left_anti")

"""Packing tokenised documents into training sequences of a fixed length.

Pieces are dealt over groups of bounded size. Each group packs its pieces by best-fit decreasing, and
dual feasible functions give a lower bound of the sequences that these pieces need. A group that
reaches its bound is certified and done. The others keep their full sequences and exchange the pieces
of the rest, which are dealt anew over fewer groups and packed again, until all are certified, one
group is left, or an exchange saves nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace
from strandworks.llm.tokens import Encoder
from strandworks.llm.words import by_size

GROUP_ROWS = 200_000
ROUNDS = 8


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokens of every document with end_id behind them, cut only if there are more than capacity.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids (little-endian unsigned
    32-bit). Cut documents have full pieces, except that the first may be shorter. Null and empty
    texts give one piece with end_id alone. tokenizer: path of a tokenizer's JSON file.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(f.read()))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in by_size(batches, 1, 4 << 20):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each length, and how much room each bin has left."""
    bins, room = np.empty(len(lengths), np.int64), []
    open_: list[list[int]] = [[] for _ in range(capacity)]
    rooms = 0  # bit r is set while a bin with room r is open
    for i, length in sorted(enumerate(lengths.tolist()), key=lambda x: -x[1]):
        if fitting := rooms >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            at = open_[left].pop()
            if not open_[left]:
                rooms ^= 1 << left
        else:
            at, left = len(room), capacity
            room.append(capacity)
        left -= length
        bins[i], room[at] = at, left
        if left:
            open_[left].append(at)
            rooms |= 1 << left
    return bins, np.array(room, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the bins, the best of two families of dual feasible functions.

    One takes lengths over capacity - e as full bins and ignores those under e; the other rounds
    (k + 1) * length / capacity down, except where it is whole.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    e = np.arange(1, capacity // 2 + 1)
    best = int((capacity * (number[-1] - number[capacity - e]) + total[capacity - e] - total[e - 1]).max())
    sizes = np.flatnonzero(count)
    for k in range(1, 40):
        times, rest = np.divmod((k + 1) * sizes, capacity)
        value = int((np.where(rest == 0, sizes * k, times * capacity) * count[sizes]).sum())
        best = max(best, -(-value // k))
    return max(-(-best // capacity), -(-int(total[-1]) // capacity))


def _packer(turn: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group; _open marks the pieces that it gives to the exchange."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bins, room = best_fit_decreasing(part["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        part, bins = part.iloc[order], bins[order]
        lengths = part["length"].to_numpy()
        total = np.cumsum(lengths) - lengths
        first = np.concatenate(([True], bins[1:] != bins[:-1]))
        return part.drop(columns="_group").assign(
            sequence_id=(turn << 56) + (int(part["_group"].iloc[0]) << 28) + bins, offset=total - np.maximum.accumulate(np.where(first, total, 0)),
            _open=(room[bins] > 0) & (len(room) > least_bins(lengths, capacity)))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece: sequence_id and offset (its place there, without gaps from 0) are added.

    pieces needs length (1 to capacity) and any columns to carry along, except sequence_id, offset
    and names that start with an underscore. An empty table gives no rows.
    """
    space, done, columns = Workspace(pieces.sparkSession), [], pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    pool = space.save(pieces, "pieces")
    rows, before = pool.count(), None
    for turn in range(ROUNDS):
        groups = max(1, -(-rows // GROUP_ROWS))

        dealt = pool.select(*columns, F.pmod(F.xxhash64(F.lit(turn), *[c for c in columns if c != "ids"]), F.lit(groups)).alias("_group"))
        placed = space.save(dealt.groupBy("_group").applyInPandas(_packer(turn, capacity), f"{schema}, sequence_id long, offset long, _open boolean"), "placed")
        state = placed.agg(F.count_distinct("sequence_id"), F.count(F.when(F.col("_open"), 1)), F.count_distinct(F.when(F.col("_open"), F.col("sequence_id")))).first()
        if before is not None and state[0] >= before[1]:
            done.append(before[0])  # the exchange saved nothing
            break
        done.append(placed.where("not _open"))
        if not state[1] or groups == 1 or turn == ROUNDS - 1:
            done.append(placed.where("_open"))
            break
        before = placed.where("_open"), state[2]
        pool, rows = before[0].select(columns), state[1]
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("_open")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents: doc_id, piece, start, length, ids_crc32 (of the piece's ids), sequence_id, offset.

    For the ids themselves, give `token_pieces` to `pack_pieces` as they are.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)

"""Fingerprints of texts that also tell what changed between two versions.

A text is cut into paragraphs: at line breaks and, within long lines, after about every fourth word, at
places that depend only on the letters before them, so that an edit moves no other cut. A text's first
words are cut one by one, so that short texts can be alike too. A sketch is an
invertible Bloom lookup table of the paragraphs' digests: each digest is added to three cells, and a cell
keeps the number of its digests, their exclusive or, and that of their checks. If one version's cells are
subtracted from another's, only the differing digests remain; a cell with a single one gives it away, and
taking it out of its other cells frees the next. If too many differ for the size, the pair is tried again
with four times the cells.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandworks.llm.tables import limit_batches
from strandworks.llm.words import Words, by_size

#: Words that start within so many bytes of a text's start are paragraphs of their own.
OPENING = 64
#: Cells in each of a fingerprint's three tables, and how much larger the next try is.
CELLS, GROWTH = 8, 4
LINE_BREAKS, SPACES = np.frombuffer(b"\n\r", np.uint8), np.frombuffer(b" \t", np.uint8)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; different numbers stay different."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Paragraphs(Words):
    """Paragraphs of a list of texts: all bytes of a text lie in one. Null and empty texts have none.

    starts, ends: in the joined bytes of all texts; text: index of the text; digest: 64 bits of the
    paragraph's bytes and of how often the same text had that paragraph before.
    """

    def __init__(self, texts: list[str | None]):
        data = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        text_ends = np.cumsum(sizes)
        buffer = np.frombuffer(b"".join(data), np.uint8)
        spaces = np.flatnonzero(np.isin(buffer, SPACES))
        before = sum(buffer[np.maximum(spaces - k, 0)].astype(np.uint64) << np.uint64(8 * k - 8) for k in (1, 2, 3, 4))
        place = spaces - (text_ends - sizes)[np.searchsorted(text_ends, spaces, side="right")]
        chosen = (mix(before) % np.uint64(4) == 0) | (place < OPENING)
        cuts = [np.flatnonzero(np.isin(buffer, LINE_BREAKS)) + 1, spaces[chosen] + 1, text_ends[sizes > 0]]
        self.ends = np.unique(np.concatenate(cuts))
        self.starts = np.concatenate(([0], self.ends[:-1])).astype(np.int64)[:len(self.ends)]
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.bytes = buffer
        self.digest = self._numbered(mix(self._hashes(buffer + np.uint16(1)) if len(buffer) else np.zeros(0, np.uint64)))

    def _numbered(self, digest: np.ndarray) -> np.ndarray:
        order = np.lexsort((digest, self.text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(digest[order]) != 0) | (np.diff(self.text[order]) != 0)
        at = np.arange(len(order))
        repeat = np.empty(len(order), np.uint64)
        repeat[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        return np.where(repeat == 0, digest, mix(digest + repeat, 1))


class Sketches:
    """Sketches of many sets of digests; `cells` is the size of each of a sketch's three tables."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.number = np.zeros(n * 3 * cells, np.int32)
        self.digest = np.zeros(n * 3 * cells, np.uint64)
        self.check = np.zeros(n * 3 * cells, np.uint32)

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: int | np.ndarray) -> None:
        """Add digests to their owners' sketches, or take them out (sign -1)."""
        check = mix(digest, 2).astype(np.uint32)
        for table in range(3):
            cell = (owner * 3 + table) * self.cells + (mix(digest, 3 + table + self.cells) % np.uint64(self.cells)).astype(np.int64)
            np.add.at(self.number, cell, np.int32(sign) if np.isscalar(sign) else sign.astype(np.int32))
            np.bitwise_xor.at(self.digest, cell, digest)
            np.bitwise_xor.at(self.check, cell, check)

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(0, self.cells)
        out.n, out.number = self.n, self.number - other.number
        out.digest, out.check = self.digest ^ other.digest, self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, digest and sign of all digests that come free, and which sketches are empty then."""
        found = []
        while True:
            alone = np.flatnonzero(np.abs(self.number) == 1)
            alone = alone[mix(self.digest[alone], 2).astype(np.uint32) == self.check[alone]]
            if not len(alone):
                break
            owner, digest, sign = alone // (3 * self.cells), self.digest[alone], self.number[alone]
            order = np.lexsort((digest, owner))  # one digest may be alone in several of its cells
            once = np.ones(len(order), bool)
            once[1:] = (np.diff(owner[order]) != 0) | (np.diff(digest[order]) != 0)
            keep = order[once]
            found.append((owner[keep], digest[keep], sign[keep]))
            self.add(owner[keep], digest[keep], -sign[keep])
        left = ((self.number != 0) | (self.digest != 0)).reshape(self.n, -1).any(axis=1) if self.n else np.zeros(0, bool)
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)]
        return *parts, ~left

    def strings(self) -> list[str]:
        """A text for each sketch: its cells' numbers, digests and checks, in base 64."""
        parts = [a.reshape(self.n, -1).astype(t) for a, t in ((self.number, "<i4"), (self.digest, "<u8"), (self.check, "<u4"))]
        return [base64.b64encode(b"".join(p[i].tobytes() for p in parts)).decode() for i in range(self.n)]


def sketch(paragraphs: Paragraphs, n: int, cells: int = CELLS) -> Sketches:
    """A sketch for each of n texts."""
    out = Sketches(n, cells)
    out.add(paragraphs.text, paragraphs.digest, 1)
    return out


def differences(old: Paragraphs, new: Paragraphs, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, digest and sign (1: only in the old text, -1: only in the new) of all that differs in n pairs of texts."""
    parts, waiting, cells = [], np.arange(n), CELLS
    while len(waiting):
        place = np.full(n, -1)
        place[waiting] = np.arange(len(waiting))
        sides = []
        for side in (old, new):
            own = place[side.text] >= 0
            sides.append(Sketches(len(waiting), cells))
            sides[-1].add(place[side.text[own]], side.digest[own], 1)
        owner, digest, sign, done = sides[0].minus(sides[1]).peel()
        whole = done[owner]
        parts.append((waiting[owner[whole]], digest[whole], sign[whole]))
        waiting, cells = waiting[~done], cells * GROWTH
    return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))


def likeness(old: Paragraphs, new: Paragraphs, n: int) -> np.ndarray:
    """Share of the paragraphs of either text that both have; 1 if both texts are empty."""
    differing = np.bincount(differences(old, new, n)[0], minlength=n)
    both = old.counts + new.counts
    return np.where(both == 0, 1.0, (both - differing) / np.maximum(both + differing, 1))


def fingerprint_versions(rows: DataFrame, key: str, text: str, versions: list[str]) -> DataFrame:
    """Fingerprints of texts and of other versions of them, in the same row, and how alike they are.

    Returns key, fingerprint and, for each column V of versions, V_fingerprint and V_likeness (0 to 1).
    Equal texts have equal fingerprints. Null counts as empty; an empty text is like an empty one only.
    Keys may repeat or be null: there is one row for each input row. Other columns are ignored.
    """
    limit_batches(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()
    names = [key, "fingerprint", *(f"{v}_{what}" for v in versions for what in ("fingerprint", "likeness"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 2 << 20):
            n = batch.num_rows
            own = Paragraphs(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(sketch(own, n).strings(), pa.string())]
            for i in range(len(versions)):
                other = Paragraphs(batch.column(2 + i).to_pylist())
                columns += [pa.array(sketch(other, n).strings(), pa.string()), pa.array(likeness(own, other, n))]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join([f"`{key}` {kind}", "fingerprint string", *(f"`{v}_fingerprint` string, `{v}_likeness` double" for v in versions)])
    return rows.select(key, text, *versions).mapInArrow(run, schema)


def changed_paragraphs(rows: DataFrame, key: str, old: str, new: str) -> DataFrame:
    """The paragraphs that only one of two versions has: key, change (removed or added), start and paragraph.

    start is the paragraph's first byte in its version's UTF-8 text. Nulls and keys as in `fingerprint_versions`.
    """
    limit_batches(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 2 << 20):
            versions = [Paragraphs(batch.column(i).to_pylist()) for i in (1, 2)]
            pair, digest, sign = differences(*versions, batch.num_rows)
            for side, which, change in zip(versions, (1, -1), ("removed", "added")):
                found = set(zip(pair[sign == which].tolist(), digest[sign == which].tolist()))
                at = [i for i, own in enumerate(zip(side.text.tolist(), side.digest.tolist())) if own in found]
                first = np.searchsorted(side.text, side.text[at])
                texts = [side.bytes[side.starts[i]:side.ends[i]].tobytes().decode("utf-8", "replace") for i in at]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(side.text[at], pa.int64())), pa.array([change] * len(at), pa.string()),
                                                  pa.array(side.starts[at] - side.starts[first], pa.int64()), pa.array(texts, pa.string())],
                                                 [key, "change", "start", "paragraph"])

    return rows.select(key, old, new).mapInArrow(run, f"`{key}` {kind}, change string, start long, paragraph string")

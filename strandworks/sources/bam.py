"""BAM files: alignment rows written to compressed files and read back in parallel.

A BAM file is a chain of compressed blocks of up to 64 kB. Tasks compress the rows they hold, and a file is
put together from these pieces, so a large file isn't one task's work. Reading first walks through each file
from record to record, which also shows whether it is whole, and notes where parts of it start; then all
parts are read at once. Files appear under their names only when they are complete.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import task_slots
from .files import PIECE_SCHEMA, open_place, put_together

SEQ_LETTERS, CIGAR_LETTERS = "=ACMGRSVTWYHKDBN", "MIDNSHP=X"
CIGAR, CIGAR_PART = re.compile(f"([0-9]{{1,9}}[{CIGAR_LETTERS}])+"), re.compile(f"([0-9]+)([{CIGAR_LETTERS}])")
FIXED = struct.Struct("<iiBBHHHiiii")
#: An empty block ends every file.
END = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
BLOCK, PART = 0xFF00, 32 << 20
NUMBERS = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}
#: A letter's two codes for each byte of a sequence, and back.
CODE = np.full(256, 15, np.uint8)
for _i, _c in enumerate(SEQ_LETTERS):
    CODE[ord(_c)] = CODE[ord(_c.lower())] = _i
LETTERS = np.frombuffer(SEQ_LETTERS.encode(), np.uint8)
RECORD_SCHEMA = ("file string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, tlen long, "
                 "seq string, qual string, nm int, as_score int, read_group string")


def _tags(text: str) -> bytes:
    out = b""
    for item in text.split("\t"):
        parts = item.split(":", 2)
        if len(parts) < 3 or len(parts[0]) != 2:
            continue
        name, kind, value = parts[0].encode(), parts[1], parts[2]
        if kind == "i":
            out += name + (b"i" + struct.pack("<i", int(value)) if int(value) < 1 << 31 else b"I" + struct.pack("<I", int(value)))
        elif kind == "f":
            out += name + b"f" + struct.pack("<f", float(value))
        elif kind == "B":
            of, *numbers = value.split(",")
            out += name + b"B" + of.encode() + struct.pack(f"<i{len(numbers)}{NUMBERS[of]}", len(numbers), *(float(n) if of == "f" else int(n) for n in numbers))
        else:
            out += name + kind.encode() + value.encode() + (b"" if kind == "A" else b"\0")
    return out


def encode_record(row, references: dict[str, int]) -> bytes | None:
    """A SAM row as a BAM record, or None if the format can't hold it."""
    seq, qual = "" if row.seq == "*" else row.seq, row.qual
    name = row.qname.encode()
    if not 0 < len(name) < 255 or qual != "*" and len(qual) != len(seq) or row.cigar != "*" and not CIGAR.fullmatch(row.cigar):
        return None
    parts = [(int(n), op) for n, op in CIGAR_PART.findall(row.cigar)]
    span = sum(n for n, op in parts if op in "MDN=X") or 1
    start, end = row.pos - 1, row.pos - 2 + span
    shift = next((s for s in (14, 17, 20, 23, 26) if start >> s == end >> s), 29)
    bin_no = (((1 << (29 - shift)) - 1) // 7 + (start >> shift)) & 0xFFFF
    own = references.get(row.rname, -1)
    codes = CODE[np.frombuffer(seq.encode("latin-1", "replace") + b"=" * (len(seq) % 2), np.uint8)]
    try:
        body = FIXED.pack(own, start, len(name) + 1, row.mapq, bin_no, len(parts), row.flag, len(seq),
                          own if row.rnext == "=" else references.get(row.rnext, -1), row.pnext - 1, row.tlen)
        body += name + b"\0" + b"".join(struct.pack("<I", n << 4 | CIGAR_LETTERS.index(op)) for n, op in parts)
        body += (codes[::2] << 4 | codes[1::2]).tobytes()
        body += b"\xff" * len(seq) if qual == "*" else bytes(ord(c) - 33 for c in qual)
        return struct.pack("<i", len(body := body + _tags(row.tags or ""))) + body
    except (struct.error, ValueError, KeyError):  # a number out of range
        return None


def _compressed(data: bytes) -> bytes:
    out = []
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK]
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        packed = packer.compress(part) + packer.flush()
        out.append(END[:16] + struct.pack("<H", len(packed) + 25) + packed + struct.pack("<II", zlib.crc32(part), len(part)))
    return b"".join(out)


def write_bam(rows: DataFrame, folder: str, contigs: list[tuple[str, int]]) -> DataFrame:
    """Write a BAM file for each value of `file`; returns (file, written, set_aside).

    rows are SAM fields as text and numbers; contigs lists names and lengths. Set aside are rows that BAM
    can't hold: qualities of another length than the bases, an unreadable CIGAR, a contig that isn't listed,
    an empty name or one over 254 bytes, numbers out of range. Nothing is written before the result is read.
    """
    references = {name: i for i, (name, _) in enumerate(contigs)}
    text = "".join(f"@SQ\tSN:{name}\tLN:{length}\n" for name, length in contigs).encode()
    header = b"BAM\1" + struct.pack("<i", len(text)) + text + struct.pack("<i", len(contigs))
    header += b"".join(struct.pack("<i", len(name.encode()) + 1) + name.encode() + b"\0" + struct.pack("<i", length) for name, length in contigs)
    known = {"*", "=", *references}

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for file, own in batch.groupby("file"):
                held, written, aside = [], 0, 0
                for row in own.itertuples(index=False):
                    record = encode_record(row, references) if {row.rname, row.rnext} <= known else None
                    held.append(record or b"")
                    written, aside = written + bool(record), aside + (not record)
                data = b"".join(held)
                yield pd.DataFrame({"file": [quote(file, safe="") + ".bam"], "number": [number], "written": [written], "set_aside": [aside], "data": [_compressed(data)]})
                number += 1

    fields = ["file", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual", "tags"]
    done = put_together(rows.select(*fields).mapInPandas(pieces, PIECE_SCHEMA), folder, _compressed(header), END)
    return done.withColumn("file", F.expr("url_decode(replace(substring(file, 1, length(file) - 4), '+', '%2B'))"))


def _blocks(path: str, offset: int) -> Iterator[tuple[int, bytes]]:
    """(offset, contents) of the blocks from `offset` on; an error if the file is damaged or cut off."""
    place, name = open_place(path)
    with place.open_input_file(name) as file:
        size, last = file.size(), b""
        file.seek(offset)
        while offset < size:
            head = file.read(18)
            if len(head) < 18 or head[:4] != END[:4] or head[12:16] != END[12:16]:
                raise ValueError(f"{path} has no BAM block at byte {offset}")
            last = head + file.read(struct.unpack("<H", head[16:])[0] - 17)
            unpacker = zlib.decompressobj(31)  # checks length and sum
            data = unpacker.decompress(last)
            if not unpacker.eof:
                raise ValueError(f"{path} is cut off at byte {offset}")
            yield offset, data
            offset += len(last)
        if last != END:
            raise ValueError(f"{path} is cut off at its end")


class _Stream:
    """Bytes of a file's blocks, one after the other; `start` is the block and place of the next byte."""

    def __init__(self, path: str, offset: int, skip: int):
        self.path, self.blocks, self.block, self.data, self.at = path, _blocks(path, offset), offset, b"", 0
        if skip:
            self.block, self.data = next(self.blocks)
            self.at = skip

    def read(self, n: int, end: bool = False) -> bytes:
        """n bytes; with `end`, b"" if the file ends here."""
        parts, left = [], n
        while left:
            if self.at == len(self.data):
                following = next(self.blocks, None)
                if following is None:
                    if end and left == n:
                        return b""
                    raise ValueError(f"{self.path} is cut off within a record")
                (self.block, self.data), self.at = following, 0
            parts.append(self.data[self.at:self.at + left])
            self.at += len(parts[-1])
            left -= len(parts[-1])
        return b"".join(parts)

    def number(self) -> int:
        return struct.unpack("<i", self.read(4))[0]


def _parts(path: str) -> Iterator[tuple]:
    """(path, offset, skip, records, names) of parts of about PART compressed bytes."""
    stream = _Stream(path, 0, 0)
    if stream.read(4) != b"BAM\1":
        raise ValueError(f"{path} is not a BAM file")
    stream.read(stream.number())
    names = []
    for _ in range(stream.number()):
        names.append(stream.read(stream.number())[:-1].decode())
        stream.number()
    start, records = (stream.block, stream.at), 0
    while size := stream.read(4, end=True):
        stream.read(struct.unpack("<i", size)[0])
        records += 1
        if stream.block - start[0] > PART:
            yield path, *start, records, names
            start, records = (stream.block, stream.at), 0
    yield path, *start, records, names


def decode_record(body: bytes, names: list[str]) -> tuple:
    """Fields of a record from qname on, with nulls for missing ones."""
    own, pos, n_name, mapq, _, n_cigar, flag, n_seq, other, pnext, tlen = FIXED.unpack_from(body)
    at = FIXED.size + n_name
    qname = body[FIXED.size:at - 1].decode()
    cigar = "".join(f"{v >> 4}{CIGAR_LETTERS[v & 15]}" for v in struct.unpack_from(f"<{n_cigar}I", body, at))
    at += 4 * n_cigar
    pairs = np.frombuffer(body, np.uint8, (n_seq + 1) // 2, at)
    seq = LETTERS[np.stack((pairs >> 4, pairs & 15), axis=1).ravel()[:n_seq]].tobytes().decode()
    at += len(pairs)
    qual = None if not n_seq or body[at] == 255 else (np.frombuffer(body, np.uint8, n_seq, at) + 33).tobytes().decode("latin-1")
    at, tags = at + n_seq, {}
    while at < len(body):
        tag, kind = body[at:at + 2].decode(), chr(body[at + 2])
        at += 3
        if kind in "ZH":
            end = body.index(0, at)
            tags[tag], at = body[at:end].decode(), end + 1
        elif kind == "B":
            at += 5 + struct.unpack_from("<i", body, at + 1)[0] * struct.calcsize(NUMBERS[chr(body[at])])
        elif kind == "A":
            at += 1
        else:
            tags[tag], = struct.unpack_from("<" + NUMBERS[kind], body, at)
            at += struct.calcsize(NUMBERS[kind])
    name = lambda i: names[i] if i >= 0 else None
    return (qname, flag, name(own), pos + 1 or None, mapq, cigar or None, name(other), pnext + 1 or None, tlen, seq or None, qual,
            tags.get("NM"), tags.get("AS"), tags.get("RG"))


def read_bam(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the BAM files in a folder; see RECORD_SCHEMA. `file` is the file's name without .bam.

    A damaged or incomplete file is an error. Hidden files are left out.
    """
    place, target = open_place(folder)
    prefix = folder[:len(folder) - len(target)] if folder.endswith(target) else ""
    paths = [prefix + f.path for f in place.get_file_info(fs.FileSelector(target)) if f.base_name.endswith(".bam") and not f.base_name.startswith(".")]
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                for part in _parts(path):
                    yield pd.DataFrame([part], columns=["path", "offset", "skip", "records", "names"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples(index=False):
                file, names = unquote(part.path.rsplit("/", 1)[1][:-4]), list(part.names)
                stream, rows = _Stream(part.path, part.offset, part.skip), []
                for i in range(part.records):
                    rows.append((file, *decode_record(stream.read(stream.number()), names)))
                    if len(rows) == 10_000 or i + 1 == part.records:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(min(max(1, len(paths)), task_slots(spark)), "path")
    found = files.mapInPandas(parts, "path string, offset long, skip long, records long, names array<string>")
    return found.repartition(task_slots(spark), "path", "offset").mapInPandas(records, RECORD_SCHEMA)

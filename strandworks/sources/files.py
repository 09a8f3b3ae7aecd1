"""Output files with names of their own, put together from pieces that many tasks make.

Each file is written under a hidden name and renamed when it is complete, so a task that fails or is
killed leaves no partial file, and a task that runs twice leaves the same file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from ..session import task_slots

PIECE_SCHEMA = "file string, number long, written long, set_aside long, data binary"


def open_place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a local path or an address like hdfs://..."""
    return fs.FileSystem.from_uri(path) if re.match("[a-z0-9]+:", path) else (fs.LocalFileSystem(), path)


def put_together(pieces: DataFrame, folder: str, head: bytes = b"", tail: bytes = b"") -> DataFrame:
    """Lazily write the pieces of each file in order of `number`; returns (file, written, set_aside), the sums of the pieces' counts."""
    place, target = open_place(folder)
    place.create_dir(target)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, target = open_place(folder)
        file, out, hidden, counts = None, None, "", [0, 0]

        def finish() -> pd.DataFrame:
            out.write(tail)
            out.close()
            place.move(hidden, f"{target}/{file}")
            return pd.DataFrame({"file": [file], "written": [counts[0]], "set_aside": [counts[1]]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.file != file:
                    if out:
                        yield finish()
                    file, hidden, counts = row.file, f"{target}/.{uuid.uuid4().hex}", [0, 0]
                    out = place.open_output_stream(hidden, compression=None)
                    out.write(head)
                out.write(row.data)
                counts = [counts[0] + row.written, counts[1] + row.set_aside]
        if out:
            yield finish()

    return pieces.repartition("file").sortWithinPartitions("file", "number").mapInPandas(run, "file string, written long, set_aside long")


def write_text_files(rows: DataFrame, folder: str, file: Column, *order: str) -> dict[str, int]:
    """Write the `text` of all rows, each followed by a line break, to the files they name, in the given order.

    Returns the number of rows in each file. Only whole pieces travel to the task that writes a file.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for name, own in batch.groupby("_file", sort=True):
                yield pd.DataFrame({"file": [name], "number": [number], "written": [len(own)], "set_aside": [0], "data": [("\n".join(own["text"]) + "\n").encode()]})
                number += 1

    rows = rows.withColumn("_file", file)
    ordered = rows.repartitionByRange(task_slots(rows.sparkSession), "_file", *order).sortWithinPartitions("_file", *order)
    done = put_together(ordered.select("_file", "text").mapInPandas(pieces, PIECE_SCHEMA), folder)
    return {r.file: r.written for r in done.collect()}

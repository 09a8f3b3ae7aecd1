"""BAM files written and read back; the alignments are made up."""

import os
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from strandworks.sources import bam
from strandworks.sources.sam import load_sam_records

FIELDS = "file string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, tlen long, seq string, qual string, tags string"
CONTIGS = [("chr1", 5_000), ("HLA-A*01:02", 900)]


def made_up_rows():
    rng, rows = random.Random(3), []
    for i in range(3_000):
        n = rng.choice([1, 50, 101])
        rows.append((rng.choice(["a.sam", "a.sam", "b/1 x.sam"]), f"read{i}", rng.choice([0, 16, 99, 2048]), rng.choice(CONTIGS)[0], rng.randrange(1, 900), 60, f"{n}M",
                     rng.choice(["=", "*", "chr1"]), rng.choice([0, 7]), -i, "".join(rng.choice("ACGTNR") for _ in range(n)), "".join(chr(33 + rng.randrange(60)) for _ in range(n)),
                     f"NM:i:{i % 7}\tAS:i:-4\tXA:Z:chr1,+5,9M,0;\tXB:B:s,1,-2\tXF:f:0.5\tXC:A:q\tRG:Z:g{i % 3}" if i % 5 else ""))
    rows = [r for r in rows if r[11] != "*"]
    rows += [rows[0], ("c.sam", "none", 4, "*", 0, 0, "*", "*", 0, 0, "*", "*", None), ("c.sam", "q", 4, "*", 0, 0, "*", "*", 0, 0, "acXgu", "*", "RG:Z:")]
    return rows


def test_files_read_back_equal(spark, tmp_path):
    good = made_up_rows()
    base = ("c.sam", "r", 0, "chr1", 1, 0, "2M", "*", 0, 0, "AC", "II", "")
    bad = [{1: ""}, {1: "x" * 255}, {6: "2Q"}, {6: "M"}, {11: "III"}, {4: 2**31 + 1}, {5: 256}, {3: "chr9"}, {12: "NM:i:9999999999"}, {11: "I\x1f"}]
    rows = good + [tuple(change.get(i, v) for i, v in enumerate(base)) for change in bad]
    sam = spark.createDataFrame(rows, FIELDS).repartition(5)
    folder = str(tmp_path / "out")
    counts = {r.file: (r.written, r.set_aside) for r in bam.write_bam(sam, folder, CONTIGS).collect()}
    assert counts["c.sam"] == (2, len(bad)) and sum(w for w, _ in counts.values()) == len(good)
    assert len(os.listdir(folder)) == 3 and not [f for f in os.listdir(folder) if f.startswith(".") and not f.endswith(".crc")]
    got = bam.read_bam(spark, folder)
    want = load_sam_records(spark.createDataFrame(good, FIELDS)).withColumn("read_group", F.expr("if(tags['RG'] is null, null, tags['RG'])"))
    want = want.withColumn("seq", F.regexp_replace(F.upper("seq"), "[XU]", "N")).select(got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_parts_hold_every_record_once(spark, tmp_path, monkeypatch):
    rows = made_up_rows()
    bam.write_bam(spark.createDataFrame(rows, FIELDS).withColumn("file", F.lit("one")), str(tmp_path), CONTIGS).collect()
    monkeypatch.setattr(bam, "PART", 20_000)
    parts = list(bam._parts(str(tmp_path / "one.bam")))
    names = []
    for path, offset, skip, records, references in parts:
        stream = bam._Stream(path, offset, skip)
        names += [bam.decode_record(stream.read(stream.number()), references)[0] for _ in range(records)]
    assert len(parts) > 3 and sorted(names) == sorted(r[1] for r in rows)


@pytest.mark.parametrize("damage", ["no end", "half", "changed byte"])
def test_damaged_files_are_errors(spark, tmp_path, damage):
    bam.write_bam(spark.createDataFrame(made_up_rows()[:200], FIELDS).withColumn("file", F.lit("one")), str(tmp_path), CONTIGS).collect()
    path = tmp_path / "one.bam"
    data = bytearray(path.read_bytes())
    if damage == "changed byte":
        data[len(data) // 2] ^= 1
    path.write_bytes(data[:-28] if damage == "no end" else data[:len(data) // 2] if damage == "half" else data)
    with pytest.raises(PythonException):
        bam.read_bam(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert bam.write_bam(spark.createDataFrame([], FIELDS), str(tmp_path / "none"), CONTIGS).collect() == []
    assert bam.read_bam(spark, str(tmp_path / "none")).collect() == []

"""Jobs that read all matches several times search for them once; the data are made up."""

import random

from strandworks.operators import seeds
from strandworks.plans import jobs


def test_matches_are_searched_once(spark, tmp_path, monkeypatch):
    rng, got = random.Random(7), []
    genome = "".join(rng.choice("ACGT") for _ in range(400))
    lines = [("g.fa", 0, 0, ">chr1"), ("g.fa", 1, 1, genome)]
    fastq = [("r.fq", i, i, text) for i, text in enumerate(["@read", genome[50:150], "+", "I" * 100])]
    for name, rows in (("genome_lines", lines), ("fastq_lines", fastq)):
        spark.createDataFrame(rows, "file string, line_id long, line_no long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    sheet = "file string, sample string, library string, read_group string, layout string, platform string, quality_offset int, mate int, adapter string"
    spark.createDataFrame([("r.fq", "s", "l", "g", "single", "ILLUMINA", 33, 0, None)], sheet).write.parquet(f"{tmp_path}/run_sheet.parquet")
    cap = seeds.cap_seed_hits
    monkeypatch.setattr(seeds, "cap_seed_hits", lambda matches, *rest: got.append(matches) or cap(matches, *rest))
    hits = jobs.cap_seed_hits(spark, str(tmp_path)).collect()
    assert [(h.qb, h.qe, h.rb, h.occ) for h in hits] == [(0, 100, 50, 1)]
    assert not got[0].inputFiles()

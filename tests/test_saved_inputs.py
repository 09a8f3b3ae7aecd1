"""Jobs of many steps get saved reads and genomes; the data are made up."""

import random

from strandworks.plans import jobs, short


def test_the_text_is_parsed_once(spark, tmp_path, monkeypatch):
    rng, got = random.Random(6), []
    genome = "".join(rng.choice("ACGT") for _ in range(400))
    lines = [("g.fa", 0, 0, ">chr1"), ("g.fa", 1, 1, genome)]
    fastq = [("r.fq", i, i, text) for i, text in enumerate(["@read", genome[50:150], "+", "I" * 100])]
    for name, rows in (("genome_lines", lines), ("fastq_lines", fastq)):
        spark.createDataFrame(rows, "file string, line_id long, line_no long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    sheet = "file string, sample string, library string, read_group string, layout string, platform string, quality_offset int, mate int, adapter string"
    spark.createDataFrame([("r.fq", "s", "l", "g", "single", "ILLUMINA", 33, 0, None)], sheet).write.parquet(f"{tmp_path}/run_sheet.parquet")
    search = short.bounded_hits
    monkeypatch.setattr(short, "bounded_hits", lambda *tables: got.extend(tables) or search(*tables))
    hits = jobs.bounded_search(spark, str(tmp_path)).collect()
    assert [(h.rb, h.re, h.nm) for h in hits] == [(50, 150, 0)]
    for table in got:
        assert not [f for f in table.inputFiles() if "_lines" in f]

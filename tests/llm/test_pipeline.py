"""The pipeline's stages over made-up documents, one after the other."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))
    passage, copied = text(30), text(200)
    docs = [(i, f"{text(80)}\nshare this page\n{text(20)}") for i in range(100)]
    docs += [(200, copied), (201, copied), (202, "share this page\n" + copied), (300, text(50) + " " + passage), (400, text(20) + " blarg " + text(20)), (500, None), (501, "")]
    toxic = [(1000 + i, text(40) + " Blarg, " + text(40)) for i in range(60)]
    rows = [(i, t, None, "site", -1, "x") for i, t in docs + toxic]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, extra string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i, _ in docs[:100] + toxic], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = table.columns
    for name, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, str(tmp_path)).cache()
        left[name] = {r.doc_id: r for r in table.collect()}
        assert name == "packing" or table.columns == columns
    clean = set(range(100)) | {200, 201, 202, 300, 500, 501}
    assert set(left["toxicity"]) == clean
    assert set(left["line dedup"]) == clean and not any("share this" in (r.text or "") for r in left["line dedup"].values())
    assert set(left["near duplicates"]) == clean - {201, 202, 501}
    assert set(left["benchmark decontamination"]) == set(left["packing"]) == clean - {201, 202, 501, 300}

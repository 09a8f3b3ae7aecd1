"""Jobs over alignment tables (typed SAM rows).

Every job here is a plan of joins, windows and aggregates over the rows of
`load_sam_records`. Per-read work groups by read name; such groups hold the
few rows of one read, so they never grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import (DUPLICATE, FIRST, MATE_UNMAPPED, PAIRED, PROPER, REVERSE, SECOND,
                             SECONDARY, SUPPLEMENTARY, UNMAPPED, cigar_count, cigar_sum, has_flag,
                             lacks_flag, leading_clip, mate_of, ref_length, trailing_clip)
from ..functions.seq import revcomp, rnd
from .genome import interval_overlap
from .ordering import global_index

ROW_COLS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual",
            "file"]


def distinct_rows(records: DataFrame) -> DataFrame:
    """Typed rows with verbatim repeats removed."""
    return (records.withColumn("_tk", F.to_json("tags"))
            .dropDuplicates(ROW_COLS + ["_tk"]).drop("_tk"))


def is_primary_row(flag="flag"):
    return lacks_flag(flag, SECONDARY) & lacks_flag(flag, SUPPLEMENTARY)


def rg(records_tags="tags"):
    return F.col(records_tags).getItem("RG")


def alignment_metrics(records: DataFrame) -> DataFrame:
    """Reference end, query length, clips, gaps and an edit-based score per placed row.

    score = M - 5 * mismatches - 6 * gap opens - gap bases, where mismatches
    are NM less the gap bases.
    """
    keys = ["qname", "flag", "rname", "pos", "cigar"]
    r = (distinct_rows(records).filter(F.col("rname").isNotNull() & F.col("cigar").isNotNull())
         .select(*keys, F.col("nm").alias("_nm_tag"))
         .withColumn("m", cigar_sum("cigar", "M"))
         .withColumn("ld", cigar_sum("cigar", "D")).withColumn("nd", cigar_count("cigar", "D"))
         .withColumn("li", cigar_sum("cigar", "I")).withColumn("ni", cigar_count("cigar", "I"))
         .withColumn("skip", cigar_sum("cigar", "N"))
         .withColumn("clip", cigar_sum("cigar", "SH"))
         .withColumn("hard", F.col("cigar").contains("H")))
    gap_bases = F.col("ld") + F.col("li")
    nm = F.greatest(F.coalesce("_nm_tag", F.lit(0)), gap_bases)
    r = r.withColumn("nm", nm)
    score = F.floor(F.col("m") - 5 * (F.col("nm") - gap_bases) - 6 * (F.col("nd") + F.col("ni"))
                    - gap_bases + F.lit(0.499))
    return (r.select(
        *keys,
        (F.col("pos") - 1 + F.col("m") + F.col("ld") + F.col("skip")).alias("end"),
        (F.col("m") + F.col("li") + F.col("clip")).cast("int").alias("l_query"),
        F.col("clip").cast("int").alias("clip"), "hard",
        (F.col("nd") + F.col("ni")).cast("int").alias("n_gaps"),
        gap_bases.cast("int").alias("gap_bases"), F.col("nm").cast("int").alias("nm"),
        score.cast("int").alias("score"))
        .dropDuplicates(keys))


def mapping_quality(records: DataFrame) -> DataFrame:
    """Default-aligner MAPQ of primary rows from AS, XS and the aligned span.

    s = XS when positive, else 19; L = the longer of query and reference
    span; mapq = rnd(6.02 (AS - s) t^2), t = id^2 (1 if L < 50 else 3/ln L).
    """
    keys = ["qname", "flag", "rname", "pos", "cigar"]
    r = (distinct_rows(records)
         .filter(F.col("rname").isNotNull() & is_primary_row() & F.col("as_score").isNotNull())
         .withColumn("xs", F.col("tags").getItem("XS").try_cast("int"))
         .withColumn("s", F.when(F.col("xs") > 0, F.col("xs")).otherwise(F.lit(19)))
         .withColumn("L", F.greatest(cigar_sum("cigar", "MI=X"), cigar_sum("cigar", "MD=X")).cast("double"))
         .withColumn("score", F.col("as_score").cast("double")))
    ident = 1 - (F.col("L") - F.col("score")) / 5 / F.col("L")
    t = ident * ident * F.when(F.col("L") < 50, F.lit(1.0)).otherwise(3 / F.log(F.col("L")))
    q = rnd(6.02 * (F.col("score") - F.col("s")) * t * t)
    mapq = F.when(F.col("s") >= F.col("score"), F.lit(0)).otherwise(F.least(F.greatest(q, F.lit(0)), F.lit(60)))
    return r.select(*keys, mapq.cast("int").alias("mapq")).dropDuplicates(keys)


def query_interval(records: DataFrame) -> DataFrame:
    """Adds qb, qe: the aligned part of the read in sequenced direction."""
    total = cigar_sum("cigar", "MIS=XH")
    lc, tc = leading_clip("cigar"), trailing_clip("cigar")
    fwd_qb, fwd_qe = lc, total - tc
    rev = has_flag("flag", REVERSE)
    return (records.withColumn("_tot", total)
            .withColumn("qb", F.when(rev, F.col("_tot") - fwd_qe).otherwise(fwd_qb))
            .withColumn("qe", F.when(rev, F.col("_tot") - fwd_qb).otherwise(fwd_qe)).drop("_tot"))


def hit_order_hash():
    """Deterministic tie-break among equal scores."""
    return F.md5(F.concat_ws("|", "qname", F.col("mate").cast("string"), "rname", F.col("pos").cast("string"),
                             F.when(has_flag("flag", REVERSE), "-").otherwise("+")))


def assign_parents(hits: DataFrame, read_keys: list[str], payload: list[str]) -> DataFrame:
    """Greedy primary/secondary labelling of each read's hits.

    `hits` has the read keys, `score`, a tie-break `h`, the read interval
    `qb`, `qe` and payload columns. Hits are taken by score (then `h`); a hit
    is secondary to the first earlier *kept* primary whose read interval it
    overlaps by at least half the shorter one, else it is primary. The rule
    depends on earlier decisions, so it is a fold (`aggregate`) over the
    read's sorted hits, run in the JVM; a read's hits are few (bounded by the
    aligner's reporting), so the per-read array is small.

    Returns read keys, payload, score, qb, qe, rank, parent, is_primary, sub
    (best secondary score of a primary) and sub_n (secondaries within 7).
    """
    fields = [(-F.col("score")).alias("neg_score"), "h"] + payload + ["qb", "qe", "score"]
    per_read = hits.groupBy(*read_keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("hs"))
    elem = per_read.schema["hs"].dataType.elementType
    out_type = ("array<struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in elem.fields)
                + ",rank:int,parent:int,is_primary:boolean>>")

    def step(acc, x):
        rank = F.size(acc["out"])
        ov = lambda p: (F.least(p["qe"], x["qe"]) - F.greatest(p["qb"], x["qb"])) >= \
            0.5 * F.least(p["qe"] - p["qb"], x["qe"] - x["qb"])
        parent = F.try_element_at(F.filter(acc["prims"], ov), F.lit(1))
        is_prim = parent.isNull()
        new_prims = F.when(is_prim, F.concat(acc["prims"], F.array(F.struct(
            rank.cast("int").alias("rank"), x["qb"].cast("long").alias("qb"), x["qe"].cast("long").alias("qe")))
        )).otherwise(acc["prims"])
        rec = F.struct(*[x[f.name].alias(f.name) for f in elem.fields], rank.cast("int").alias("rank"),
                       F.coalesce(parent["rank"], rank).cast("int").alias("parent"), is_prim.alias("is_primary"))
        return F.struct(new_prims.alias("prims"), F.concat(acc["out"], F.array(rec)).alias("out"))

    start = F.struct(F.array().cast("array<struct<rank:int,qb:long,qe:long>>").alias("prims"),
                     F.array().cast(out_type).alias("out"))
    folded = per_read.select(*read_keys, F.inline(F.aggregate("hs", start, step)["out"])).drop("neg_score")
    w = Window.partitionBy(*read_keys, "parent")
    sec = ~F.col("is_primary")
    pscore = F.max(F.when(F.col("is_primary"), F.col("score"))).over(w)
    return (folded.withColumn("_best_sec", F.max(F.when(sec, F.col("score"))).over(w))
            .withColumn("_n_close", F.sum(F.when(sec & (F.col("score") >= pscore - 7), 1).otherwise(0)).over(w))
            .withColumn("sub", F.when(F.col("is_primary"), F.col("_best_sec")).cast("int"))
            .withColumn("sub_n", F.when(F.col("is_primary"), F.col("_n_close")).cast("int"))
            .drop("_best_sec", "_n_close"))


def mark_primary(records: DataFrame) -> DataFrame:
    """Label each placed hit of a read primary or secondary; record sub and sub_n.

    A read is (qname, mate); ties in score break on an md5 of the hit.
    """
    hits = (distinct_rows(records).filter(F.col("rname").isNotNull() & F.col("pos").isNotNull()
                                          & F.col("as_score").isNotNull() & F.col("cigar").isNotNull())
            .withColumn("mate", mate_of("flag").cast("int")))
    hits = query_interval(hits).withColumn("h", hit_order_hash()).withColumn("score", F.col("as_score"))
    out = assign_parents(hits, ["qname", "mate"], ["rname", "pos", "flag"])
    return out.select("qname", "mate", "rname", "pos", "flag", "is_primary", "parent", "sub", "sub_n")


def collect_alt_hits(records: DataFrame) -> DataFrame:
    """XA value of each primary row: near-best secondaries of the same read end.

    Candidates score at least 0.8 (single precision) of the primary; the
    list is null when there are none or more than five.
    """
    r = distinct_rows(records).filter(F.col("as_score").isNotNull()).withColumn("_end", F.col("flag").bitwiseAND(192))
    prim = r.filter(is_primary_row()).select("qname", "_end", "flag", "rname", "pos",
                                             F.col("as_score").alias("p_as"))
    sec = r.filter(has_flag("flag", SECONDARY)).select(
        "qname", "_end", F.col("rname").alias("s_rname"), F.col("pos").alias("s_pos"),
        F.col("flag").alias("s_flag"), F.col("cigar").alias("s_cigar"), F.col("nm").alias("s_nm"),
        F.col("as_score").alias("s_as"))
    cand = prim.join(sec, ["qname", "_end"]).filter(F.col("s_as") >= F.lit(0.800000011920929) * F.col("p_as"))
    entry = F.concat(F.col("s_rname"), F.lit(","),
                     F.when(has_flag("s_flag", REVERSE), "-").otherwise("+"), F.col("s_pos").cast("string"),
                     F.lit(","), F.col("s_cigar"), F.lit(","), F.coalesce("s_nm", F.lit(0)).cast("string"),
                     F.lit(";"))
    keys = ["qname", "flag", "rname", "pos"]
    lists = (cand.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct((-F.col("s_as")).alias("a"), F.col("s_rname").alias("b"),
                                             F.col("s_pos").alias("c"), entry.alias("e")))).alias("l"))
        .select(*keys, F.when(F.col("n") <= 5, F.array_join(F.transform("l", lambda x: x["e"]), ""))
                .alias("xa")))
    return prim.select(*keys).dropDuplicates(keys).join(lists, keys, "left").select(*keys, "xa")


def collect_split_hits(records: DataFrame) -> DataFrame:
    """SA value of each part of a split read: the read's other parts, main first."""
    r = (distinct_rows(records).filter(F.col("rname").isNotNull() & lacks_flag("flag", SECONDARY))
         .withColumn("_end", F.col("flag").bitwiseAND(192))
         .withColumn("supplementary", has_flag("flag", SUPPLEMENTARY))
         # Rows are distinct, so a hash of the whole row identifies it in both branches.
         .withColumn("_id", F.md5(F.to_json(F.struct(*ROW_COLS, "tags")))))
    entry = F.concat_ws(",", "rname", F.col("pos").cast("string"),
                        F.when(has_flag("flag", REVERSE), "-").otherwise("+"),
                        F.regexp_replace(F.coalesce("cigar", F.lit("*")), "H", "S"),
                        F.col("mapq").cast("string"), F.coalesce("nm", F.lit(0)).cast("string"))
    parts = r.groupBy("qname", "_end").agg(F.array_sort(F.collect_list(F.struct(
        F.col("supplementary").alias("a"), F.col("rname").alias("b"), F.col("pos").alias("c"),
        F.col("_id").alias("id"), F.concat(entry, F.lit(";")).alias("e")))).alias("parts"))
    joined = r.join(parts, ["qname", "_end"])
    others = F.filter("parts", lambda p: p["id"] != F.col("_id"))
    return joined.select("qname", "flag", "rname", "pos", "supplementary",
                         F.when(F.size("parts") > 1, F.array_join(F.transform(others, lambda p: p["e"]), ""))
                         .alias("sa"))


def expand_alt_hits(records: DataFrame) -> DataFrame:
    """Input rows plus one secondary row per XA entry (`chr,SIGNpos,cigar,nm;`).

    The new row is reverse-complemented (and qualities reversed) when its
    strand differs from the source row's.
    """
    base = records.select("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
                          "seq", "qual", F.col("nm").cast("int").alias("nm"), F.lit(False).alias("added"))
    xa = (records.withColumn("_xa", F.col("tags").getItem("XA")).filter(F.col("_xa").isNotNull())
          .select("qname", "flag", "rnext", "pnext", "seq", "qual",
                  F.explode(F.split("_xa", ";")).alias("e"))
          .filter(F.col("e").rlike(r"^[^,]+,[+-][0-9]+,[^,]+,[0-9]+$"))
          .withColumn("p", F.split("e", ",")))
    sign_rev = F.substring(F.col("p").getItem(1), 1, 1) == "-"
    row_rev = has_flag("flag", REVERSE)
    flip = sign_rev != row_rev
    added = xa.select(
        "qname",
        (F.lit(256) + F.col("flag").bitwiseAND(1769) + F.when(sign_rev, 16).otherwise(0)).cast("int").alias("flag"),
        F.col("p").getItem(0).alias("rname"),
        F.abs(F.substring(F.col("p").getItem(1), 2, 100).cast("long")).alias("pos"),
        F.lit(0).alias("mapq"), F.col("p").getItem(2).alias("cigar"), "rnext", "pnext",
        F.lit(0).cast("long").alias("tlen"),
        F.when(flip, revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(flip, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
        F.col("p").getItem(3).try_cast("int").alias("nm"), F.lit(True).alias("added"))
    return base.unionByName(added)


def _paired_primaries(records: DataFrame) -> DataFrame:
    """One row per qname with its flag-64 and flag-128 primary rows side by side.

    Only qnames with exactly one of each are kept. The join is on qname, so
    the two mates meet in one shuffle.
    """
    r = distinct_rows(records).filter(is_primary_row())
    r = r.withColumn("mate", mate_of("flag"))
    counts = r.groupBy("qname").agg(F.sum(F.when(has_flag("flag", FIRST), 1).otherwise(0)).alias("n1"),
                                    F.sum(F.when(has_flag("flag", SECOND), 1).otherwise(0)).alias("n2"))
    ok = counts.filter((F.col("n1") == 1) & (F.col("n2") == 1)).select("qname")
    cols = ["flag", "rname", "pos", "cigar", "mapq", "tags", "as_score"]
    m1 = r.filter(has_flag("flag", FIRST)).select("qname", *[F.col(c).alias(c + "1") for c in cols])
    m2 = r.filter(has_flag("flag", SECOND)).select("qname", *[F.col(c).alias(c + "2") for c in cols])
    return m1.join(ok, "qname").join(m2, "qname")


def attach_mates(records: DataFrame) -> DataFrame:
    """Mate fields of paired primary rows: flags, RNEXT, PNEXT and signed TLEN.

    An unmapped mate takes its mapped partner's contig, position and strand.
    TLEN runs between 5' ends and is 0 across contigs or if a mate is unmapped.
    """
    p = _paired_primaries(records)
    for i in (1, 2):
        p = p.withColumn(f"mapped{i}", F.col(f"rname{i}").isNotNull() & lacks_flag(f"flag{i}", UNMAPPED))
        p = p.withColumn(f"rev{i}", has_flag(f"flag{i}", REVERSE))
    for i, j in ((1, 2), (2, 1)):
        take = ~F.col(f"mapped{i}") & F.col(f"mapped{j}")
        p = (p.withColumn(f"r{i}", F.when(take, F.col(f"rname{j}")).otherwise(F.col(f"rname{i}")))
             .withColumn(f"p{i}", F.when(take, F.col(f"pos{j}")).otherwise(F.col(f"pos{i}")))
             .withColumn(f"s{i}", F.when(take, F.col(f"rev{j}")).otherwise(F.col(f"rev{i}"))))
    out = []
    for i, j in ((1, 2), (2, 1)):
        keep = F.col(f"flag{i}").bitwiseAND(2 | 64 | 128 | 512 | 1024)
        flag = (keep.bitwiseOR(F.lit(PAIRED))
                .bitwiseOR(F.when(~F.col(f"mapped{i}"), UNMAPPED).otherwise(0))
                .bitwiseOR(F.when(~F.col(f"mapped{j}"), MATE_UNMAPPED).otherwise(0))
                .bitwiseOR(F.when(F.col(f"s{i}"), REVERSE).otherwise(0))
                .bitwiseOR(F.when(F.col(f"s{j}"), 32).otherwise(0)))
        five = lambda k: F.when(F.col(f"rev{k}"), F.col(f"pos{k}") + ref_length(f"cigar{k}") - 1).otherwise(F.col(f"pos{k}"))
        diff = five(j) - five(i)
        tlen = F.when(F.col(f"mapped{i}") & F.col(f"mapped{j}") & (F.col(f"rname{i}") == F.col(f"rname{j}")),
                      diff + F.signum(diff).cast("long")).otherwise(F.lit(0))
        out.append(p.select("qname", F.lit(i).alias("mate"), flag.cast("int").alias("flag"),
                            F.col(f"r{i}").alias("rname"), F.col(f"p{i}").alias("pos"),
                            F.col(f"r{j}").alias("rnext"), F.when(F.col(f"r{j}").isNotNull(), F.col(f"p{j}")).alias("pnext"),
                            tlen.cast("long").alias("tlen")))
    return out[0].unionByName(out[1])


def _unclipped_five(flag, pos, cigar):
    rev = has_flag(flag, REVERSE)
    return F.when(rev, F.col(pos) + ref_length(cigar) - 1 + trailing_clip(cigar)).otherwise(
        F.col(pos) - leading_clip(cigar))


def _duplicate_marks(records: DataFrame) -> DataFrame:
    """(qname, mate, flag, mapped, read_group, duplicate) for primary rows."""
    r = (distinct_rows(records).filter(is_primary_row())
         .withColumn("mate", mate_of("flag"))
         .withColumn("mapped", F.col("rname").isNotNull() & lacks_flag("flag", UNMAPPED))
         .withColumn("read_group", rg())
         .withColumn("end", F.when(F.col("mapped"), F.concat_ws(
             ":", "rname", _unclipped_five("flag", "pos", "cigar").cast("string"),
             F.when(has_flag("flag", REVERSE), "-").otherwise("+")))))
    mapped = r.filter("mapped")
    # Per read: both mates' ends when both are mapped, else its own end.
    ends = mapped.groupBy("qname").agg(
        F.min(F.when(F.col("mate") == 1, F.col("end"))).alias("e1"),
        F.min(F.when(F.col("mate") == 2, F.col("end"))).alias("e2"),
        # The pair's library: that of its first mate's row with the smallest end (deterministic
        # even when a mate has several primary rows; a missing tag counts as its own library).
        F.min(F.struct("mate", "end", F.coalesce("read_group", F.lit("\u0000")).alias("lib"))).alias("_first"))
    ends = ends.withColumn("pair_lib", F.col("_first.lib")).drop("_first")
    sig = (mapped.join(ends, "qname")
           .withColumn("both", F.col("e1").isNotNull() & F.col("e2").isNotNull() & (F.col("mate") > 0))
           .withColumn("sig", F.when(F.col("both"), F.array("pair_lib", F.least("e1", "e2"), F.greatest("e1", "e2")))
                       .otherwise(F.array(F.coalesce("read_group", F.lit("\u0000")), F.col("end")))))
    # min per signature aggregates map-side, so a hot locus costs one row per task.
    keep = sig.groupBy("sig").agg(F.min("qname").alias("keeper"))
    marked = (sig.join(keep, "sig").withColumn("duplicate", F.col("qname") != F.col("keeper"))
              .groupBy("qname").agg(F.max("duplicate").alias("dup_read")))
    return (r.join(marked, "qname", "left")
            .withColumn("duplicate", F.col("mapped") & F.coalesce("dup_read", F.lit(False)))
            .select("qname", "mate", "flag", "mapped", "read_group", "duplicate"))


def mark_duplicates(records: DataFrame) -> DataFrame:
    """Flag 1024 on all but the smallest name among reads with equal ends.

    Pairs with both mates mapped compare the unordered pair of unclipped 5'
    ends (contig, position, strand) within a library; reads with no mapped
    mate compare their own end with other such reads. Mates share the mark.
    """
    d = _duplicate_marks(records)
    flag = F.when(F.col("duplicate"), F.col("flag").bitwiseOR(F.lit(DUPLICATE))).otherwise(
        F.col("flag").bitwiseAND(F.lit(~DUPLICATE)))
    return d.select("qname", F.col("mate").cast("int"), flag.cast("int").alias("flag"), "duplicate")


def duplicate_rate_by_library(records: DataFrame) -> DataFrame:
    """Share of mapped primary reads marked duplicate, per read group."""
    d = _duplicate_marks(records)
    return (d.groupBy("read_group").agg(F.count(F.when(F.col("mapped"), 1)).alias("examined"),
                                        F.count(F.when(F.col("duplicate"), 1)).alias("duplicates"))
            .withColumn("rate", F.when(F.col("examined") > 0, F.col("duplicates") / F.col("examined"))))


def mapping_summary(records: DataFrame) -> DataFrame:
    """Per read group: record, secondary, supplementary, duplicate, mapped and pairing counts."""
    r = distinct_rows(records).withColumn("read_group", rg())
    return summary_counts(r)


def summary_counts(r: DataFrame) -> DataFrame:
    """The counts of `mapping_summary` over rows that carry read_group."""
    f = F.col("flag")
    prim_paired = is_primary_row() & has_flag(f, PAIRED)
    mapped = lacks_flag(f, UNMAPPED)
    c = lambda cond: F.count(F.when(cond, 1))
    other = prim_paired & mapped & lacks_flag(f, MATE_UNMAPPED) & F.col("rnext").isNotNull() & (
        F.col("rnext") != F.col("rname"))
    return r.groupBy("read_group").agg(
        F.count(F.lit(1)).alias("total"), c(has_flag(f, SECONDARY)).alias("secondary"),
        c(has_flag(f, SUPPLEMENTARY)).alias("supplementary"), c(has_flag(f, DUPLICATE)).alias("duplicates"),
        c(mapped).alias("mapped"), c(prim_paired).alias("paired"),
        c(prim_paired & has_flag(f, PROPER) & mapped).alias("proper"),
        c(prim_paired & mapped & lacks_flag(f, MATE_UNMAPPED)).alias("both_mapped"),
        c(prim_paired & mapped & has_flag(f, MATE_UNMAPPED)).alias("singletons"),
        c(other).alias("other_contig"), c(other & (F.col("mapq") >= 5)).alias("other_contig_q5"))


def sort_alignments(records: DataFrame, contigs: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Coordinate order with a dense 0-based rank.

    Known contigs sort by rid, unknown ones after them by name, unplaced rows
    last. The sort is a range shuffle; the rank is a per-partition row number
    plus the sizes of earlier partitions (see `global_index`), so no step
    puts all rows in one task.
    """
    names = F.broadcast(contigs.select(F.col("name").alias("rname"), F.col("rid").alias("_rid")))
    r = records.join(names, "rname", "left")
    placed = F.col("rname").isNotNull()
    keyed = r.select(
        "qname", "flag", "rname", "pos",
        F.when(~placed, 2).when(F.col("_rid").isNull(), 1).otherwise(0).alias("k0"),
        F.col("_rid").alias("k1"), F.when(placed & F.col("_rid").isNull(), F.col("rname")).alias("k2"),
        F.when(placed, F.col("pos")).alias("k3"),
        F.col("qname").alias("k4"), F.col("flag").alias("k5"),
        F.when(placed, F.col("mapq")).alias("k6"), F.when(placed, F.col("cigar")).alias("k7"),
        F.when(placed, F.col("seq")).alias("k8"))
    order = [F.col(f"k{i}").asc_nulls_first() for i in range(9)]
    n = n_partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (global_index(keyed, order, n, "rank")
            .select("rank", "qname", "flag", "rname", "pos"))


def overlap_regions(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Placed alignments overlapping gene intervals, with the overlap length."""
    m = alignment_metrics(records).select("qname", "flag", "rname", "pos", F.col("pos") - 1, "end") \
        .withColumnRenamed("(pos - 1)", "a_s").withColumnRenamed("end", "a_e")
    g = regions.select("rname", "gene", "start", "end", F.col("start").alias("g_s"), F.col("end").alias("g_e"))
    j = interval_overlap(m, g, "rname", "a_s", "a_e", "g_s", "g_e")
    return j.select("qname", "flag", "rname", "pos", "gene", "start", "end", F.col("overlap").cast("long"))


def _reads_from_rows(records: DataFrame) -> DataFrame:
    """Primary rows as sequenced reads: strand restored, one row per (qname, mate)."""
    r = (distinct_rows(records)
         .filter(is_primary_row() & F.col("seq").isNotNull()
                 & ~F.coalesce(F.col("cigar"), F.lit("")).contains("H"))
         .withColumn("mate", mate_of("flag").cast("tinyint")))
    rev = has_flag("flag", REVERSE)
    r = (r.withColumn("seq", F.when(rev, F.reverse(F.translate("seq", "ACGTNacgtn", "TGCANtgcan")))
                      .otherwise(F.col("seq")))
         .withColumn("qual", F.when(rev, F.reverse("qual")).otherwise(F.col("qual")))
         .withColumn("read_group", rg()))
    w = Window.partitionBy("qname", "mate").orderBy("file", "seq", "qual", "flag")
    return r.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def alignments_to_reads(records: DataFrame, which: str = "all") -> DataFrame:
    """Sequenced reads recovered from earlier alignments (primary rows, original strand)."""
    r = _reads_from_rows(records)
    if which != "all":
        r = r.filter(F.col("mate") == int(which))
    return r.select("qname", "mate", "seq", "qual", "read_group")


def extract_unmapped_reads(records: DataFrame) -> DataFrame:
    """Reads whose primary row is unmapped, in sequenced orientation, with mate status."""
    r = _reads_from_rows(records).filter(has_flag("flag", UNMAPPED))
    return r.select("qname", "mate", "seq", "qual",
                    (lacks_flag("flag", MATE_UNMAPPED) & has_flag("flag", PAIRED)).alias("mate_mapped"))

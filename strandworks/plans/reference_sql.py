"""DuckDB SQL stating what the table jobs return.

Each constant is a standalone query over views named like the input tables
(`sam_records`, `fastq_lines`, `genome_lines`, ...). They are written for
clarity, not scale, and the tests compare each job with its statement.
Shared steps (parsing SAM tags, FASTQ records, FASTA contigs) are text
fragments joined into each statement.
"""

from __future__ import annotations


def _tag(name: str, expr: str = "tags") -> str:
    """Value of one TAG:TYPE:VALUE item (first occurrence), NULL if absent."""
    return ("NULLIF(regexp_extract(chr(9) || coalesce(" + expr + ", '') || chr(9), "
            "'\\t" + name + ":[^:\\t]*:([^\\t]*)', 1), '')")


def _ref_len(c: str) -> str:
    """Sum of CIGAR M, D, N, =, X lengths."""
    return _ops(c, "MDN=X")


def _ops(c: str, ops: str) -> str:
    return ("coalesce(list_sum(list_transform(regexp_extract_all(" + c + ", '(\\d+)[" + ops + "]', 1), "
            "lambda x: x::BIGINT)), 0)")


def _nruns(c: str, ops: str) -> str:
    return "len(regexp_extract_all(" + c + ", '(\\d+)[" + ops + "]', 1))"


def _lead_clip(c: str) -> str:
    return _ops("regexp_extract(" + c + ", '^(?:\\d+[SH])*', 0)", "SH")


def _trail_clip(c: str) -> str:
    return _ops("regexp_extract(" + c + ", '(?:\\d+[SH])*$', 0)", "SH")


# Typed SAM rows, with verbatim repeats removed.
SAM_DISTINCT = """
sd AS (SELECT DISTINCT * FROM sam_records),
s AS (
  SELECT qname, flag,
         CASE WHEN rname <> '*' THEN rname END AS rname,
         CASE WHEN pos <> 0 THEN pos END AS pos, mapq,
         CASE WHEN cigar <> '*' THEN cigar END AS cigar,
         CASE WHEN rnext = '=' THEN CASE WHEN rname <> '*' THEN rname END
              WHEN rnext <> '*' THEN rnext END AS rnext,
         CASE WHEN pnext <> 0 THEN pnext END AS pnext, tlen,
         CASE WHEN seq <> '*' THEN seq END AS seq,
         CASE WHEN qual <> '*' THEN qual END AS qual,
         tags, file,
         TRY_CAST(@NM@ AS INTEGER) AS nm, TRY_CAST(@AS@ AS INTEGER) AS as_score,
         TRY_CAST(@XS@ AS INTEGER) AS xs, @RG@ AS rg, @XA@ AS xa
  FROM sd)
""".replace("@NM@", _tag("NM")).replace("@AS@", _tag("AS")).replace("@XS@", _tag("XS")) \
   .replace("@RG@", _tag("RG")).replace("@XA@", _tag("XA"))

SAM_ALL = SAM_DISTINCT.replace("SELECT DISTINCT * FROM sam_records", "SELECT * FROM sam_records")


MAPPING_SUMMARY_SQL = "WITH " + SAM_DISTINCT + """
SELECT rg AS read_group, count(*) AS total,
  count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
  count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
  count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicates,
  count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0) AS paired,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 2 <> 0 AND flag & 4 = 0) AS proper,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0) AS both_mapped,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 <> 0) AS singletons,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0
                   AND rnext IS NOT NULL AND rnext <> rname) AS other_contig,
  count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0
                   AND rnext IS NOT NULL AND rnext <> rname AND mapq >= 5) AS other_contig_q5
FROM s GROUP BY rg
"""

ALIGNMENT_METRICS_SQL = "WITH " + SAM_DISTINCT + """,
m AS (
  SELECT qname, flag, rname, pos, cigar, nm AS nm_tag,
         @M@ AS m, @LD@ AS ld, @ND@ AS nd, @LI@ AS li, @NI@ AS ni, @SKIP@ AS skip, @CLIP@ AS clip,
         contains(cigar, 'H') AS hard
  FROM s WHERE rname IS NOT NULL AND cigar IS NOT NULL),
m2 AS (SELECT *, greatest(coalesce(nm_tag, 0), ld + li) AS nm2 FROM m)
SELECT DISTINCT ON (qname, flag, rname, pos, cigar)
  qname, flag, rname, pos, cigar, pos - 1 + m + ld + skip AS "end",
  (m + li + clip)::INTEGER AS l_query, clip::INTEGER AS clip, hard, (nd + ni)::INTEGER AS n_gaps,
  (ld + li)::INTEGER AS gap_bases, nm2::INTEGER AS nm,
  floor(m - 5 * (nm2 - ld - li) - 6 * (nd + ni) - (ld + li) + 0.499)::INTEGER AS score
FROM m2
""".replace("@M@", _ops("cigar", "M")).replace("@LD@", _ops("cigar", "D")).replace("@ND@", _nruns("cigar", "D")) \
   .replace("@LI@", _ops("cigar", "I")).replace("@NI@", _nruns("cigar", "I")).replace("@SKIP@", _ops("cigar", "N")) \
   .replace("@CLIP@", _ops("cigar", "SH"))

MAPPING_QUALITY_SQL = "WITH " + SAM_DISTINCT + """,
q AS (
  SELECT qname, flag, rname, pos, cigar, as_score::DOUBLE AS score,
         CASE WHEN xs > 0 THEN xs ELSE 19 END AS sv,
         greatest(@QL@, @RL@)::DOUBLE AS l
  FROM s WHERE rname IS NOT NULL AND flag & 2304 = 0 AND as_score IS NOT NULL),
q2 AS (SELECT *, (1 - (l - score) / 5 / l) AS ident FROM q),
q3 AS (SELECT *, ident * ident * (CASE WHEN l < 50 THEN 1.0 ELSE 3 / ln(l) END) AS t FROM q2)
SELECT DISTINCT ON (qname, flag, rname, pos, cigar) qname, flag, rname, pos, cigar,
  (CASE WHEN sv >= score THEN 0
        ELSE least(greatest(trunc(6.02 * (score - sv) * t * t + 0.499), 0), 60) END)::INTEGER AS mapq
FROM q3
""".replace("@QL@", _ops("cigar", "MI=X")).replace("@RL@", _ops("cigar", "MD=X"))

COLLECT_ALT_HITS_SQL = "WITH " + SAM_DISTINCT + """,
a AS (SELECT *, flag & 192 AS e FROM s WHERE as_score IS NOT NULL),
p AS (SELECT DISTINCT qname, e, flag, rname, pos, as_score AS p_as FROM a WHERE flag & 2304 = 0),
c AS (
  SELECT p.qname, p.flag, p.rname, p.pos, x.as_score AS s_as, x.rname AS s_rname, x.pos AS s_pos,
         x.rname || ',' || CASE WHEN x.flag & 16 <> 0 THEN '-' ELSE '+' END || x.pos::VARCHAR || ',' ||
         x.cigar || ',' || coalesce(x.nm, 0)::VARCHAR || ';' AS entry
  FROM p JOIN a x ON x.qname = p.qname AND x.e = p.e
  WHERE x.flag & 256 <> 0 AND x.as_score >= 0.800000011920929 * p.p_as),
l AS (SELECT qname, flag, rname, pos, count(*) AS n,
             string_agg(entry, '' ORDER BY -s_as, s_rname, s_pos, entry) AS xa
      FROM c GROUP BY ALL)
SELECT DISTINCT p.qname, p.flag, p.rname, p.pos, CASE WHEN l.n <= 5 THEN l.xa END AS xa
FROM p LEFT JOIN l ON l.qname = p.qname AND l.flag = p.flag AND l.rname IS NOT DISTINCT FROM p.rname
                   AND l.pos IS NOT DISTINCT FROM p.pos
"""

COLLECT_SPLIT_HITS_SQL = "WITH " + SAM_DISTINCT + """,
a AS (SELECT *, flag & 192 AS e, flag & 2048 <> 0 AS supplementary, row_number() OVER () AS id
      FROM s WHERE rname IS NOT NULL AND flag & 256 = 0),
x AS (SELECT *, rname || ',' || pos::VARCHAR || ',' || CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END || ',' ||
             replace(coalesce(cigar, '*'), 'H', 'S') || ',' || mapq::VARCHAR || ',' || coalesce(nm, 0)::VARCHAR || ';'
             AS entry FROM a),
n AS (SELECT qname, e, count(*) AS parts FROM a GROUP BY ALL)
SELECT a.qname, a.flag, a.rname, a.pos, a.supplementary,
  CASE WHEN n.parts > 1 THEN (
    SELECT string_agg(o.entry, '' ORDER BY o.supplementary, o.rname, o.pos, o.id)
    FROM x o WHERE o.qname = a.qname AND o.e = a.e AND o.id <> a.id) END AS sa
FROM a JOIN n ON n.qname = a.qname AND n.e = a.e
"""

def _pairs(x: str, extra: str) -> str:
    """CTEs pr{x}, pc{x}, p{x}, po{x}: primary rows of qnames with one first and one second mate."""
    return """
pr@X AS (SELECT * FROM s WHERE flag & 2304 = 0 @EXTRA@),
pc@X AS (SELECT qname FROM pr@X GROUP BY qname
       HAVING count(*) FILTER (WHERE flag & 64 <> 0) = 1 AND count(*) FILTER (WHERE flag & 128 <> 0) = 1),
p@X AS (
  SELECT a.qname, a.flag AS flag1, a.rname AS rname1, a.pos AS pos1, a.cigar AS cigar1, a.mapq AS mapq1,
         a.as_score AS as1, a.xs AS xs1, a.rg AS rg1,
         b.flag AS flag2, b.rname AS rname2, b.pos AS pos2, b.cigar AS cigar2, b.mapq AS mapq2,
         b.as_score AS as2, b.xs AS xs2, b.rg AS rg2
  FROM pr@X a JOIN pc@X USING (qname) JOIN pr@X b ON b.qname = a.qname AND b.flag & 128 <> 0
  WHERE a.flag & 64 <> 0),
po@X AS (
  SELECT *, abs(five1 - five2) AS dist,
    CASE WHEN rev1 <> rev2 THEN CASE WHEN (CASE WHEN rev1 THEN five2 ELSE five1 END)
                                        < (CASE WHEN rev1 THEN five1 ELSE five2 END) THEN 'FR' ELSE 'RF' END
         WHEN NOT rev1 THEN CASE WHEN five2 > five1 THEN 'FF' ELSE 'RR' END
         ELSE CASE WHEN five2 < five1 THEN 'FF' ELSE 'RR' END END AS orientation
  FROM (SELECT *, flag1 & 16 <> 0 AS rev1, flag2 & 16 <> 0 AS rev2,
               CASE WHEN flag1 & 16 <> 0 THEN pos1 - 1 + @RL1@ - 1 ELSE pos1 - 1 END AS five1,
               CASE WHEN flag2 & 16 <> 0 THEN pos2 - 1 + @RL2@ - 1 ELSE pos2 - 1 END AS five2
        FROM p@X))
""".replace("@RL1@", _ref_len("cigar1")).replace("@RL2@", _ref_len("cigar2")).replace("@X", x).replace(
        "@EXTRA@", extra)


_DISTS = _pairs("", "AND flag & 4 = 0") + """,
d AS (SELECT rg1 AS read_group, orientation, dist FROM po
      WHERE rname1 = rname2 AND (CASE WHEN xs1 > 0 THEN xs1 ELSE 19 END) <= 0.8 * as1
        AND (CASE WHEN xs2 > 0 THEN xs2 ELSE 19 END) <= 0.8 * as2 AND dist BETWEEN 1 AND 10000)
"""

_STATS = _DISTS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY read_group, orientation ORDER BY dist) - 1 AS i,
                  count(*) OVER (PARTITION BY read_group, orientation) AS n FROM d),
q AS (SELECT read_group, orientation, any_value(n) AS n,
             max(dist) FILTER (WHERE i = trunc(0.25 * n + 0.499)) AS p25,
             max(dist) FILTER (WHERE i = trunc(0.5 * n + 0.499)) AS p50,
             max(dist) FILTER (WHERE i = trunc(0.75 * n + 0.499)) AS p75
      FROM ranked GROUP BY ALL),
q2 AS (SELECT *, greatest(1, trunc(p25 - 2 * (p75 - p25) + 0.499)) AS lo,
              trunc(p75 + 2 * (p75 - p25) + 0.499) AS hi FROM q),
mom AS (SELECT d.read_group, d.orientation, avg(d.dist) AS avg, stddev_pop(d.dist) AS std
        FROM d JOIN q2 USING (read_group, orientation) WHERE d.dist BETWEEN q2.lo AND q2.hi GROUP BY ALL),
st AS (
  SELECT q2.*, mom.avg, mom.std,
    greatest(1, least(trunc(p25 - 3 * (p75 - p25) + 0.499), trunc(mom.avg - 4 * mom.std + 0.499))) AS low,
    greatest(trunc(p75 + 3 * (p75 - p25) + 0.499), trunc(mom.avg + 4 * mom.std + 0.499)) AS high,
    (n < 10 OR n < 0.05 * max(n) OVER (PARTITION BY read_group)) AS failed
  FROM q2 LEFT JOIN mom USING (read_group, orientation))
"""

INSERT_SIZE_STATS_SQL = "WITH " + SAM_DISTINCT + "," + _STATS + """
SELECT read_group, orientation, n::BIGINT AS n,
  CASE WHEN NOT failed THEN p25 END::INTEGER AS p25, CASE WHEN NOT failed THEN p50 END::INTEGER AS p50,
  CASE WHEN NOT failed THEN p75 END::INTEGER AS p75, CASE WHEN NOT failed THEN avg END AS avg,
  CASE WHEN NOT failed THEN std END AS std, CASE WHEN NOT failed THEN low END::INTEGER AS low,
  CASE WHEN NOT failed THEN high END::INTEGER AS high, failed
FROM st
"""

DISCORDANT_PAIRS_SQL = "WITH " + SAM_DISTINCT + "," + _STATS + "," + _pairs("_all", "") + """,
fr AS (SELECT read_group, low, high, failed FROM st WHERE orientation = 'FR')
SELECT qname, read_group, reason FROM (
  SELECT po_all.qname, po_all.rg1 AS read_group,
    CASE WHEN rname1 <> rname2 THEN 'other_contig'
         WHEN orientation <> 'FR' THEN 'orientation'
         WHEN fr.failed IS NULL OR fr.failed OR dist < fr.low OR dist > fr.high THEN 'distance' END AS reason
  FROM po_all LEFT JOIN fr ON fr.read_group IS NOT DISTINCT FROM po_all.rg1
  WHERE rname1 IS NOT NULL AND flag1 & 4 = 0 AND rname2 IS NOT NULL AND flag2 & 4 = 0)
WHERE reason IS NOT NULL
"""

ATTACH_MATES_SQL = "WITH " + SAM_DISTINCT + "," + _pairs("", "") + """,
m AS (SELECT *, rname1 IS NOT NULL AND flag1 & 4 = 0 AS mapped1, rname2 IS NOT NULL AND flag2 & 4 = 0 AS mapped2
      FROM po),
t AS (SELECT *,
        CASE WHEN NOT mapped1 AND mapped2 THEN rname2 ELSE rname1 END AS r1,
        CASE WHEN NOT mapped1 AND mapped2 THEN pos2 ELSE pos1 END AS q1,
        CASE WHEN NOT mapped1 AND mapped2 THEN rev2 ELSE rev1 END AS s1,
        CASE WHEN NOT mapped2 AND mapped1 THEN rname1 ELSE rname2 END AS r2,
        CASE WHEN NOT mapped2 AND mapped1 THEN pos1 ELSE pos2 END AS q2,
        CASE WHEN NOT mapped2 AND mapped1 THEN rev1 ELSE rev2 END AS s2,
        five2 - five1 AS d12
      FROM m)
SELECT qname, 1 AS mate,
  ((flag1 & 1730) | 1 | CASE WHEN NOT mapped1 THEN 4 ELSE 0 END | CASE WHEN NOT mapped2 THEN 8 ELSE 0 END
   | CASE WHEN s1 THEN 16 ELSE 0 END | CASE WHEN s2 THEN 32 ELSE 0 END)::INTEGER AS flag,
  r1 AS rname, q1 AS pos, r2 AS rnext, CASE WHEN r2 IS NOT NULL THEN q2 END AS pnext,
  (CASE WHEN mapped1 AND mapped2 AND rname1 = rname2 THEN d12 + sign(d12) ELSE 0 END)::BIGINT AS tlen
FROM t
UNION ALL
SELECT qname, 2 AS mate,
  ((flag2 & 1730) | 1 | CASE WHEN NOT mapped2 THEN 4 ELSE 0 END | CASE WHEN NOT mapped1 THEN 8 ELSE 0 END
   | CASE WHEN s2 THEN 16 ELSE 0 END | CASE WHEN s1 THEN 32 ELSE 0 END)::INTEGER AS flag,
  r2 AS rname, q2 AS pos, r1 AS rnext, CASE WHEN r1 IS NOT NULL THEN q1 END AS pnext,
  (CASE WHEN mapped1 AND mapped2 AND rname1 = rname2 THEN -d12 + sign(-d12) ELSE 0 END)::BIGINT AS tlen
FROM t
"""

_DUPS = """
r AS (SELECT *, CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS mate,
             rname IS NOT NULL AND flag & 4 = 0 AS mapped
      FROM s WHERE flag & 2304 = 0),
e AS (SELECT *, CASE WHEN mapped THEN rname || ':' ||
               (CASE WHEN flag & 16 <> 0 THEN pos + @RL@ - 1 + @TC@ ELSE pos - @LC@ END)::VARCHAR || ':' ||
               CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END END AS fe FROM r),
ends AS (SELECT qname, min(fe) FILTER (WHERE mate = 1) AS e1, min(fe) FILTER (WHERE mate = 2) AS e2,
                split_part(min(mate::VARCHAR || '|' || fe || '|' || coalesce(rg, chr(0))), '|', 3) AS pair_lib
         FROM e WHERE mapped GROUP BY qname),
sig AS (SELECT e.qname, e.mate,
          CASE WHEN ends.e1 IS NOT NULL AND ends.e2 IS NOT NULL AND e.mate > 0
               THEN 'P|' || ends.pair_lib || '|' || least(ends.e1, ends.e2) || '|' || greatest(ends.e1, ends.e2)
               ELSE 'S|' || coalesce(e.rg, chr(0)) || '|' || e.fe END AS sg
        FROM e JOIN ends USING (qname) WHERE e.mapped),
keep AS (SELECT sg, min(qname) AS keeper FROM sig GROUP BY sg),
dq AS (SELECT qname, bool_or(qname <> keeper) AS dup_read FROM sig JOIN keep USING (sg) GROUP BY qname),
marked AS (SELECT r.qname, r.mate, r.flag, r.mapped, r.rg, r.mapped AND coalesce(dq.dup_read, false) AS duplicate
           FROM r LEFT JOIN dq USING (qname))
""".replace("@RL@", _ref_len("cigar")).replace("@TC@", _trail_clip("cigar")).replace("@LC@", _lead_clip("cigar"))

MARK_DUPLICATES_SQL = "WITH " + SAM_DISTINCT + "," + _DUPS + """
SELECT qname, mate::INTEGER AS mate,
  (CASE WHEN duplicate THEN flag | 1024 ELSE flag & ~1024 END)::INTEGER AS flag, duplicate
FROM marked
"""

DUPLICATE_RATE_BY_LIBRARY_SQL = "WITH " + SAM_DISTINCT + "," + _DUPS + """
SELECT rg AS read_group, count(*) FILTER (WHERE mapped) AS examined, count(*) FILTER (WHERE mapped AND duplicate) AS duplicates,
  CASE WHEN count(*) FILTER (WHERE mapped) > 0
       THEN (count(*) FILTER (WHERE mapped AND duplicate))::DOUBLE / count(*) FILTER (WHERE mapped) END AS rate
FROM marked GROUP BY rg
"""

_READS_FROM_ROWS = """
rr AS (SELECT *, CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS mate
       FROM s WHERE flag & 2304 = 0 AND seq IS NOT NULL AND NOT contains(coalesce(cigar, ''), 'H')),
rv AS (SELECT qname, mate, flag, rg, file,
         CASE WHEN flag & 16 <> 0 THEN reverse(translate(seq, 'ACGTNacgtn', 'TGCANtgcan')) ELSE seq END AS seq2,
         CASE WHEN flag & 16 <> 0 THEN reverse(qual) ELSE qual END AS qual2 FROM rr),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qname, mate ORDER BY file, seq2, qual2, flag) AS k
        FROM rv) WHERE k = 1)
"""

ALIGNMENTS_TO_READS_SQL = "WITH " + SAM_DISTINCT + "," + _READS_FROM_ROWS + """
SELECT qname, mate::TINYINT AS mate, seq2 AS seq, qual2 AS qual, rg AS read_group FROM one
"""

EXTRACT_UNMAPPED_READS_SQL = "WITH " + SAM_DISTINCT + "," + _READS_FROM_ROWS + """
SELECT qname, mate::TINYINT AS mate, seq2 AS seq, qual2 AS qual, (flag & 8 = 0 AND flag & 1 <> 0) AS mate_mapped
FROM one WHERE flag & 4 <> 0
"""

EXPAND_ALT_HITS_SQL = "WITH " + SAM_ALL + """,
base AS (SELECT qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual, nm, false AS added FROM s),
ent AS (SELECT s.*, unnest(string_split(xa, ';')) AS e FROM s WHERE xa IS NOT NULL),
ok AS (SELECT *, string_split(e, ',') AS p FROM ent WHERE regexp_full_match(e, '[^,]+,[+-][0-9]+,[^,]+,[0-9]+')),
added AS (
  SELECT qname,
    (256 + (flag & 1769) + CASE WHEN substr(p[2], 1, 1) = '-' THEN 16 ELSE 0 END)::INTEGER AS flag,
    p[1] AS rname, abs(substr(p[2], 2)::BIGINT) AS pos, 0 AS mapq, p[3] AS cigar, rnext, pnext, 0::BIGINT AS tlen,
    CASE WHEN (substr(p[2], 1, 1) = '-') <> (flag & 16 <> 0)
         THEN reverse(translate(seq, 'ACGTacgt', 'TGCAtgca')) ELSE seq END AS seq,
    CASE WHEN (substr(p[2], 1, 1) = '-') <> (flag & 16 <> 0) THEN reverse(qual) ELSE qual END AS qual,
    TRY_CAST(p[4] AS INTEGER) AS nm, true AS added
  FROM ok)
SELECT * FROM base UNION ALL SELECT * FROM added
"""

SORT_ALIGNMENTS_SQL = "WITH " + SAM_ALL + "," + """
@GENOME@,
k AS (SELECT s.*, c.rid FROM s LEFT JOIN g_hdr c ON c.name = s.rname)
SELECT (row_number() OVER (ORDER BY
          CASE WHEN rname IS NULL THEN 2 WHEN rid IS NULL THEN 1 ELSE 0 END, rid NULLS FIRST,
          CASE WHEN rname IS NOT NULL AND rid IS NULL THEN rname END NULLS FIRST,
          CASE WHEN rname IS NOT NULL THEN pos END NULLS FIRST, qname NULLS FIRST, flag NULLS FIRST,
          CASE WHEN rname IS NOT NULL THEN mapq END NULLS FIRST,
          CASE WHEN rname IS NOT NULL THEN cigar END NULLS FIRST,
          CASE WHEN rname IS NOT NULL THEN seq END NULLS FIRST) - 1)::BIGINT AS rank,
  qname, flag, rname, pos
FROM k
"""

# FASTA contigs: headers with rid, and whole contig sequences.
GENOME = """
g_lines AS (SELECT file, line_no, regexp_replace(text, '\\r$', '') AS text FROM genome_lines),
g_ne AS (SELECT * FROM g_lines WHERE text <> ''),
g_hdr AS (
  SELECT file, line_no AS h_line, regexp_extract(text, '^>([^\\s]*)', 1) AS name,
         CASE WHEN regexp_matches(text, '^>[^\\s]*\\s') THEN regexp_extract(text, '^>[^\\s]*\\s(.*)$', 1) END AS comment,
         (row_number() OVER (ORDER BY file, line_no) - 1)::INTEGER AS rid,
         lead(line_no) OVER (PARTITION BY file ORDER BY line_no) AS h_end
  FROM g_ne WHERE starts_with(text, '>')),
g_body AS (
  SELECT h.rid, l.line_no, upper(l.text) AS seq FROM g_ne l JOIN g_hdr h
    ON l.file = h.file AND l.line_no > h.h_line AND (h.h_end IS NULL OR l.line_no < h.h_end)),
g_contig AS (
  SELECT h.rid, h.name, h.comment, h.file, coalesce(string_agg(b.seq, '' ORDER BY b.line_no), '') AS seq
  FROM g_hdr h LEFT JOIN g_body b USING (rid) GROUP BY ALL),
g_cat AS (SELECT rid, name, comment, file, length(seq)::BIGINT AS len,
                 coalesce(sum(length(seq)) OVER (ORDER BY rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
                 AS "offset", seq FROM g_contig)
"""

SORT_ALIGNMENTS_SQL = SORT_ALIGNMENTS_SQL.replace("@GENOME@", GENOME.strip().rstrip(","))

LOAD_FASTA_GENOME_SQL = "WITH " + GENOME + """,
t AS (SELECT rid, name, seq, unnest(range(0, (length(seq) + 9999) // 10000)) AS tile FROM g_contig)
SELECT rid, name, tile::INTEGER AS tile, (tile * 10000)::BIGINT AS start, substr(seq, tile * 10000 + 1, 10000) AS seq
FROM t
"""

# Maximal runs of one non-ACGT character, by character position.
_HOLES = """,
chars AS (SELECT rid, unnest(range(0, length(seq))) AS i, seq FROM g_contig),
ch AS (SELECT rid, i, substr(seq, i + 1, 1) AS b FROM chars),
amb AS (SELECT rid, i, b, i - row_number() OVER (PARTITION BY rid, b ORDER BY i) AS grp
        FROM ch WHERE b NOT IN ('A', 'C', 'G', 'T')),
holes AS (SELECT rid, min(i)::BIGINT AS start, count(*)::INTEGER AS len, any_value(b) AS base
          FROM amb GROUP BY rid, b, grp)
"""

AMBIGUOUS_RUNS_SQL = "WITH " + GENOME + _HOLES + "SELECT rid, start, len, base FROM holes"

_ALT = """
a_lines AS (SELECT line_id, regexp_replace(text, '\\r$', '') AS text FROM alt_map_lines),
a_body AS (SELECT line_id, text, string_split(text, chr(9)) AS f FROM a_lines
           WHERE NOT starts_with(text, '@') AND text <> ''),
a_good AS (SELECT min(line_id) AS line_id, text, any_value(f) AS f FROM a_body WHERE len(f) >= 11 GROUP BY text),
a_rows AS (SELECT line_id, f[1] AS alt_name, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname0,
                  TRY_CAST(f[4] AS BIGINT) AS pos0, f[6] AS cigar0, array_to_string(f[12:], chr(9)) AS tg FROM a_good),
a_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alt_name ORDER BY line_id) AS k FROM a_rows)
            WHERE k = 1),
alt AS (
  SELECT alt_name, coalesce(flag & 4 = 0 AND rname0 <> '*', false) AS mapped,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN rname0 END AS rname,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN pos0 - 1 END AS start,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN pos0 - 1 + @RL@ END AS "end",
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN flag & 16 <> 0 ELSE false END AS is_rev,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN cigar0 END AS cigar,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN @AL@ END AS alt_len,
         CASE WHEN coalesce(flag & 4 = 0 AND rname0 <> '*', false) THEN TRY_CAST(@NM@ AS INTEGER) END AS nm
  FROM a_first)
""".replace("@RL@", _ref_len("cigar0")).replace("@AL@", _ops("cigar0", "MIS=X")).replace("@NM@", _tag("NM", "tg"))

LOAD_ALT_MAP_SQL = "WITH " + _ALT + 'SELECT alt_name, mapped, rname, start, "end", is_rev, cigar, alt_len, nm FROM alt'

CONTIG_CATALOG_SQL = "WITH " + GENOME + _HOLES + "," + _ALT + """
SELECT c.rid, c.name, c.comment, c.len, c."offset",
  length(regexp_replace(c.seq, '[ACGT]', '', 'g'))::BIGINT AS n_amb,
  (SELECT count(*) FROM holes h WHERE h.rid = c.rid)::INTEGER AS n_holes,
  c.name IN (SELECT alt_name FROM alt) AS is_alt
FROM g_cat c
"""

COMPOSE_GENOME_SQL = "WITH " + GENOME + """,
k AS (SELECT *, list_position(['primary.fa', 'hla.fa', 'decoy.fa'], file) AS o FROM g_cat
      WHERE list_position(['primary.fa', 'hla.fa', 'decoy.fa'], file) IS NOT NULL AND NOT regexp_matches(name, '_alt_'))
SELECT (row_number() OVER (ORDER BY o, rid) - 1)::INTEGER AS new_rid, name, file, len,
  coalesce(sum(len) OVER (ORDER BY o, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset"
FROM k
"""

LOAD_GENE_REGIONS_SQL = """
SELECT DISTINCT rname, start, "end", upper(regexp_replace(gene, '^\\s+|\\s+$', '', 'g')) AS gene
FROM gene_regions WHERE "end" > start
"""

FETCH_REGION_SEQUENCES_SQL = "WITH " + GENOME + """,
r AS (""" + LOAD_GENE_REGIONS_SQL + """)
SELECT r.rname, r.start, r."end", r.gene,
  CASE WHEN c.rid IS NULL THEN NULL
       WHEN r.start >= c.len THEN ''
       ELSE substr(c.seq, r.start + 1, least(r."end", c.len) - r.start) END AS seq
FROM r LEFT JOIN g_cat c ON c.name = r.rname
"""

COUNT_AMBIGUOUS_BASES_SQL = "WITH " + SAM_DISTINCT + "," + GENOME + _HOLES + """,
sp AS (SELECT DISTINCT qname, flag, rname, pos, cigar FROM s WHERE rname IS NOT NULL AND cigar IS NOT NULL),
sp2 AS (SELECT sp.*, c.rid, pos - 1 AS a, pos - 1 + @RL@ AS b FROM sp JOIN g_hdr c ON c.name = sp.rname)
SELECT qname, flag, rname, pos, cigar,
  coalesce((SELECT sum(greatest(0, least(b, h.start + h.len) - greatest(a, h.start))) FROM holes h
            WHERE h.rid = sp2.rid), 0)::BIGINT AS xn
FROM sp2
""".replace("@RL@", _ref_len("cigar"))

OVERLAP_REGIONS_SQL = "WITH " + "am AS (" + ALIGNMENT_METRICS_SQL + "), g AS (" + LOAD_GENE_REGIONS_SQL + """)
SELECT am.qname, am.flag, am.rname, am.pos, g.gene, g.start, g."end",
  (least(am."end", g."end") - greatest(am.pos - 1, g.start))::BIGINT AS overlap
FROM am JOIN g ON g.rname = am.rname
WHERE least(am."end", g."end") - greatest(am.pos - 1, g.start) > 0
"""

_EXONS = """
e_lines AS (SELECT line_id, regexp_replace(text, '\\r$', '') AS text FROM exon_lines),
e_ne AS (SELECT * FROM e_lines WHERE text <> ''),
e_hdr AS (SELECT line_id AS h, regexp_extract(text, '^>([^\\s]*)', 1) AS header,
                 lead(line_id) OVER (ORDER BY line_id) AS h_end FROM e_ne WHERE starts_with(text, '>')),
e_rec AS (SELECT h.h, h.header, coalesce(string_agg(upper(l.text), '' ORDER BY l.line_id), '') AS seq
          FROM e_hdr h LEFT JOIN e_ne l ON l.line_id > h.h AND (h.h_end IS NULL OR l.line_id < h.h_end)
          GROUP BY ALL),
e_parsed AS (SELECT h, regexp_extract(header, '^(.*)_[^_]*$', 1) AS allele,
                    TRY_CAST(regexp_extract(header, '_([^_]*)$', 1) AS INTEGER) AS exon, seq FROM e_rec),
exons AS (SELECT allele, exon, regexp_extract(allele, '^([^*]*)', 1) AS gene, seq FROM (
            SELECT *, row_number() OVER (PARTITION BY allele, exon ORDER BY h) AS k FROM e_parsed
            WHERE allele <> '' AND exon IS NOT NULL) WHERE k = 1)
"""

LOAD_EXON_SEQUENCES_SQL = "WITH " + _EXONS + "SELECT allele, exon, gene, seq FROM exons"

PRIMARY_EXONS_SQL = "WITH " + _EXONS + """,
n AS (SELECT gene, exon, count(DISTINCT allele) AS n_alleles FROM exons GROUP BY ALL)
SELECT gene, exon, n_alleles::BIGINT AS n_alleles, n_alleles = max(n_alleles) OVER (PARTITION BY gene) AS is_primary
FROM n
"""

# FASTQ records.
FASTQ = """
fq_l AS (SELECT file, line_no, regexp_replace(text, '\\r$', '') AS text FROM fastq_lines),
fq_g AS (SELECT file, line_no // 4 AS rec_no,
                max(CASE WHEN line_no % 4 = 0 THEN text END) AS l0, max(CASE WHEN line_no % 4 = 1 THEN text END) AS l1,
                max(CASE WHEN line_no % 4 = 2 THEN text END) AS l2, max(CASE WHEN line_no % 4 = 3 THEN text END) AS l3
         FROM fq_l GROUP BY ALL),
fq AS (SELECT file, rec_no, regexp_extract(l0, '^@([^ \\t]*)', 1) AS name,
              CASE WHEN regexp_matches(l0, '^@[^ \\t]*[ \\t]') THEN regexp_extract(l0, '^@[^ \\t]*[ \\t](.*)$', 1) END
              AS comment, l1 AS seq, l3 AS qual
       FROM fq_g WHERE l0 IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL
         AND starts_with(l0, '@') AND starts_with(l2, '+')),
fq_bad AS (SELECT file, rec_no FROM fq_g WHERE NOT (l0 IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL
           AND l3 IS NOT NULL AND starts_with(l0, '@') AND starts_with(l2, '+'))),
rs AS (SELECT fq.*, run_sheet.sample, run_sheet.library, run_sheet.read_group, run_sheet.layout,
              run_sheet.quality_offset, run_sheet.adapter, run_sheet.run_id, run_sheet.mate AS sheet_mate
       FROM fq JOIN run_sheet USING (file)),
nr AS (SELECT file, rec_no, comment, layout, adapter, run_id, sheet_mate, sample,
              CASE WHEN length(name) > 2 AND regexp_matches(name, '/[0-9]$') THEN substr(name, 1, length(name) - 2)
                   ELSE name END AS name,
              regexp_replace(upper(seq), '[^ACGT]', 'N', 'g') AS seq,
              CASE WHEN quality_offset = 64 THEN
                   array_to_string(list_transform(string_split(qual, ''), lambda c: chr(ascii(c) - 31)), '')
                   ELSE qual END AS qual
       FROM rs)
"""

LOAD_FASTQ_SQL = "WITH " + FASTQ + "SELECT file, rec_no, name, comment, seq, qual FROM fq"

NORMALIZE_READS_SQL = "WITH " + FASTQ + "SELECT file, rec_no, name, seq, qual FROM nr"

# Edit budget d per read length: least k >= 1 with P(Poisson(0.02 n) > k) < 0.04.
_FILTER = """,
lens AS (SELECT DISTINCT length(seq) AS n FROM nr WHERE length(seq) > 0),
pmf AS (SELECT n, j, exp(j * ln(0.02 * n) - 0.02 * n - lgamma(j + 1)) AS pj
        FROM lens, range(0, (0.02 * n + 12 * sqrt(0.02 * n) + 20)::BIGINT) t(j)),
cdf AS (SELECT n, j, sum(pj) OVER (PARTITION BY n ORDER BY j) AS c FROM pmf),
budget AS (SELECT n, min(j) AS d FROM cdf WHERE j >= 1 AND 1 - c < 0.04 GROUP BY n),
fx AS (SELECT nr.*, length(seq) AS n, length(seq) - length(replace(seq, 'N', '')) AS n_count FROM nr),
fy AS (SELECT fx.*, budget.d,
        CASE WHEN length(coalesce(qual, '')) <> fx.n THEN 'quality_length'
             WHEN coalesce(regexp_matches(comment, '^[^:]*:Y'), false) THEN 'instrument_filter'
             WHEN fx.n < 19 THEN 'too_short'
             WHEN n_count > budget.d THEN 'too_many_n' END AS reason
      FROM fx LEFT JOIN budget USING (n))
"""

FILTER_READS_SQL = "WITH " + FASTQ + _FILTER + """
SELECT file, rec_no, reason, reason IS NULL OR reason IN ('too_short', 'too_many_n') AS keep, n_count::INTEGER AS n_count
FROM fy
"""

_ADAPTERS = """,
ac AS (SELECT nr.*, upper(adapter) AS a, length(seq) AS n FROM nr),
acut AS (SELECT ac.file, ac.rec_no,
          coalesce((SELECT min(i) FROM range(0, ac.n) t(i)
                    WHERE least(ac.n - i, length(ac.a)) >= 5
                      AND substr(upper(ac.seq), i + 1, least(ac.n - i, length(ac.a))) = substr(ac.a, 1, least(ac.n - i, length(ac.a)))
                      AND NOT contains(substr(upper(ac.seq), i + 1, least(ac.n - i, length(ac.a))), 'N')), ac.n) AS k,
          ac.seq, ac.qual, ac.n
        FROM ac)
"""

TRIM_ADAPTERS_SQL = "WITH " + FASTQ + _ADAPTERS + """
SELECT file, rec_no, substr(seq, 1, k) AS seq, substr(qual, 1, k) AS qual, (n - k)::INTEGER AS clipped FROM acut
"""

PAIR_MATE_FILES_SQL = "WITH " + FASTQ + """,
m1 AS (SELECT * FROM nr WHERE layout = 'paired' AND sheet_mate = 1),
m2 AS (SELECT * FROM nr WHERE layout = 'paired' AND sheet_mate = 2)
SELECT m1.run_id, m1.rec_no, m1.name, m1.seq AS seq1, m1.qual AS qual1, m2.seq AS seq2, m2.qual AS qual2
FROM m1 JOIN m2 ON m1.run_id = m2.run_id AND m1.rec_no = m2.rec_no AND m1.name = m2.name
"""

CLASSIFY_INTERLEAVED_SQL = "WITH " + FASTQ + """,
r AS (SELECT file, rec_no, name, lag(name) OVER w AS prev_name, lead(name) OVER w AS next_name,
             lag(rec_no) OVER w AS prev_rec, row_number() OVER w AS i
      FROM nr WHERE layout <> 'paired' WINDOW w AS (PARTITION BY file ORDER BY rec_no)),
st AS (SELECT *, max(CASE WHEN prev_name IS NULL OR prev_name <> name THEN i END)
                   OVER (PARTITION BY file ORDER BY rec_no) AS run_start FROM r),
k AS (SELECT *, i - run_start AS k FROM st)
SELECT file, rec_no,
  CASE WHEN (k % 2 = 0 AND next_name = name) OR k % 2 = 1 THEN 'pair' ELSE 'single' END AS status,
  (CASE WHEN k % 2 = 0 AND next_name = name THEN 1 WHEN k % 2 = 1 THEN 2 ELSE 0 END)::TINYINT AS mate,
  CASE WHEN k % 2 = 1 THEN prev_rec ELSE rec_no END AS pair_start
FROM k
"""

RUN_SUMMARY_SQL = "WITH " + FASTQ + _FILTER + _ADAPTERS + """,
files AS (SELECT DISTINCT file FROM fastq_lines)
SELECT f.file,
  (SELECT count(*) FROM fq WHERE fq.file = f.file)::BIGINT AS records,
  (SELECT count(*) FROM fq_bad WHERE fq_bad.file = f.file)::BIGINT AS incomplete,
  coalesce((SELECT sum(length(seq)) FROM fq WHERE fq.file = f.file), 0)::BIGINT AS bases,
  (SELECT count(*) FROM fy WHERE fy.file = f.file AND reason = 'quality_length')::BIGINT AS quality_length,
  (SELECT count(*) FROM fy WHERE fy.file = f.file AND reason = 'instrument_filter')::BIGINT AS instrument_filter,
  (SELECT count(*) FROM fy WHERE fy.file = f.file AND reason = 'too_short')::BIGINT AS too_short,
  (SELECT count(*) FROM fy WHERE fy.file = f.file AND reason = 'too_many_n')::BIGINT AS too_many_n,
  (SELECT count(*) FROM acut WHERE acut.file = f.file AND n - k > 0)::BIGINT AS with_adapter
FROM files f
"""

LIFT_ALT_HITS_SQL = "WITH am AS (" + ALIGNMENT_METRICS_SQL + "), " + _ALT + """,
ops AS (SELECT alt_name, start, generate_subscripts(o, 1) AS k, unnest(o) AS op FROM (
          SELECT alt_name, start, regexp_extract_all(cigar, '(\\d+[MIDNSHP=X])') AS o FROM alt WHERE mapped)),
ops2 AS (SELECT alt_name, start, k, right(op, 1) AS t, left(op, length(op) - 1)::BIGINT AS n FROM ops),
ops3 AS (SELECT *, CASE WHEN t IN ('M', 'I', 'S', '=', 'X') THEN n ELSE 0 END AS alen,
                   CASE WHEN t IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END AS plen FROM ops2),
blocks AS (SELECT alt_name, start, t,
             coalesce(sum(alen) OVER w, 0) AS a0, coalesce(sum(alen) OVER w, 0) + alen AS a1,
             coalesce(sum(plen) OVER w, 0) AS p0
           FROM ops3 WINDOW w AS (PARTITION BY alt_name ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rows AS (SELECT am.*, alt.rname AS primary_rname, alt.is_rev AS alt_rev,
           CASE WHEN alt.is_rev THEN alt.alt_len - 1 - (am.pos - 1) ELSE am.pos - 1 END AS x1,
           CASE WHEN alt.is_rev THEN alt.alt_len - 1 - (am."end" - 1) ELSE am."end" - 1 END AS x2
         FROM am JOIN alt ON alt.alt_name = am.rname AND alt.mapped WHERE NOT am.hard),
l AS (SELECT rows.*,
        (SELECT b.start + CASE WHEN b.t IN ('M', '=', 'X') THEN b.p0 + x1 - b.a0 WHEN b.t = 'I' THEN b.p0 END
         FROM blocks b WHERE b.alt_name = rows.rname AND x1 >= b.a0 AND x1 < b.a1 AND b.a1 > b.a0) AS l1,
        (SELECT b.start + CASE WHEN b.t IN ('M', '=', 'X') THEN b.p0 + x2 - b.a0 WHEN b.t = 'I' THEN b.p0 END
         FROM blocks b WHERE b.alt_name = rows.rname AND x2 >= b.a0 AND x2 < b.a1 AND b.a1 > b.a0) AS l2
      FROM rows)
SELECT qname, flag, rname, pos, primary_rname,
  CASE WHEN l1 IS NOT NULL AND l2 IS NOT NULL THEN least(l1, l2) END::BIGINT AS lifted_start,
  CASE WHEN l1 IS NOT NULL AND l2 IS NOT NULL THEN greatest(l1, l2) + 1 END::BIGINT AS lifted_end,
  ((flag & 16 <> 0) <> alt_rev) AS lifted_rev
FROM l
"""

BIN_READS_BY_GENE_SQL = "WITH lifted AS (" + LIFT_ALT_HITS_SQL + "), am AS (" + ALIGNMENT_METRICS_SQL + "), " + _ALT + """,
own AS (SELECT qname, flag, rname AS c, pos - 1 AS s, "end" AS e FROM am
        WHERE flag & 2304 = 0 AND rname NOT IN (SELECT alt_name FROM alt WHERE mapped)),
lf AS (SELECT qname, flag, primary_rname AS c, lifted_start AS s, lifted_end AS e FROM lifted
       WHERE flag & 2304 = 0 AND lifted_start IS NOT NULL),
spans AS (SELECT * FROM own UNION ALL SELECT * FROM lf),
genes AS (SELECT regexp_extract(alt_name, '^(HLA-[^*]+)\\*[0-9]', 1) AS gene, rname, start, "end" FROM alt
          WHERE mapped AND regexp_matches(alt_name, '^(HLA-[^*]+)\\*[0-9]'))
SELECT DISTINCT g.gene, sp.qname,
  (CASE WHEN sp.flag & 64 <> 0 THEN 1 WHEN sp.flag & 128 <> 0 THEN 2 ELSE 0 END)::INTEGER AS mate
FROM spans sp JOIN genes g ON g.rname = sp.c AND least(sp.e, g."end") > greatest(sp.s, g.start)
"""

KMER_SPECTRUM_SQL = "WITH " + GENOME + """,
p AS (SELECT rid, unnest(range(0, greatest(length(seq) - 18, 0))) AS i, seq FROM g_contig),
km AS (SELECT substr(seq, i + 1, 19) AS w FROM p),
ok AS (SELECT w, reverse(translate(w, 'ACGT', 'TGCA')) AS r FROM km WHERE regexp_full_match(w, '[ACGT]+')),
c AS (SELECT least(w, r) AS kmer, count(*) AS occ FROM ok GROUP BY 1)
SELECT occ::BIGINT AS occ, count(*)::BIGINT AS n_kmers FROM c GROUP BY occ
"""

ALL = {
    "mapping_summary": MAPPING_SUMMARY_SQL,
    "alignment_metrics": ALIGNMENT_METRICS_SQL,
    "mapping_quality": MAPPING_QUALITY_SQL,
    "collect_alt_hits": COLLECT_ALT_HITS_SQL,
    "collect_split_hits": COLLECT_SPLIT_HITS_SQL,
    "insert_size_stats": INSERT_SIZE_STATS_SQL,
    "discordant_pairs": DISCORDANT_PAIRS_SQL,
    "attach_mates": ATTACH_MATES_SQL,
    "mark_duplicates": MARK_DUPLICATES_SQL,
    "duplicate_rate_by_library": DUPLICATE_RATE_BY_LIBRARY_SQL,
    "alignments_to_reads": ALIGNMENTS_TO_READS_SQL,
    "extract_unmapped_reads": EXTRACT_UNMAPPED_READS_SQL,
    "expand_alt_hits": EXPAND_ALT_HITS_SQL,
    "sort_alignments": SORT_ALIGNMENTS_SQL,
    "load_fasta_genome": LOAD_FASTA_GENOME_SQL,
    "ambiguous_runs": AMBIGUOUS_RUNS_SQL,
    "load_alt_map": LOAD_ALT_MAP_SQL,
    "contig_catalog": CONTIG_CATALOG_SQL,
    "compose_genome": COMPOSE_GENOME_SQL,
    "load_gene_regions": LOAD_GENE_REGIONS_SQL,
    "fetch_region_sequences": FETCH_REGION_SEQUENCES_SQL,
    "count_ambiguous_bases": COUNT_AMBIGUOUS_BASES_SQL,
    "overlap_regions": OVERLAP_REGIONS_SQL,
    "load_exon_sequences": LOAD_EXON_SEQUENCES_SQL,
    "primary_exons": PRIMARY_EXONS_SQL,
    "load_fastq": LOAD_FASTQ_SQL,
    "normalize_reads": NORMALIZE_READS_SQL,
    "filter_reads": FILTER_READS_SQL,
    "trim_adapters": TRIM_ADAPTERS_SQL,
    "pair_mate_files": PAIR_MATE_FILES_SQL,
    "classify_interleaved": CLASSIFY_INTERLEAVED_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "lift_alt_hits": LIFT_ALT_HITS_SQL,
    "bin_reads_by_gene": BIN_READS_BY_GENE_SQL,
    "kmer_spectrum": KMER_SPECTRUM_SQL,
}

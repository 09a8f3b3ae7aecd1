"""Column expressions for SAM fields: flags, CIGAR strings and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .seq import col_

# SAM flag bits.
PAIRED = 1
PROPER = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST = 64
SECOND = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has_flag(flag, bit: int) -> Column:
    return (col_(flag).bitwiseAND(F.lit(bit))) != 0


def lacks_flag(flag, bit: int) -> Column:
    return (col_(flag).bitwiseAND(F.lit(bit))) == 0


def mate_of(flag) -> Column:
    """1 for a first read, 2 for a second read, else 0."""
    return (F.when(has_flag(flag, FIRST), 1).when(has_flag(flag, SECOND), 2).otherwise(0))


def cigar_sum(cigar, ops: str) -> Column:
    """Sum of the lengths of CIGAR operations whose letter is in `ops`."""
    parts = F.regexp_extract_all(col_(cigar), F.lit(r"(\d+)[" + ops + "]"), 1)
    return F.aggregate(parts, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def cigar_count(cigar, ops: str) -> Column:
    """Number of CIGAR runs whose letter is in `ops`."""
    return F.size(F.regexp_extract_all(col_(cigar), F.lit(r"(\d+)[" + ops + "]"), 1))


def ref_length(cigar) -> Column:
    """Bases of the reference a CIGAR covers (M, D, N, =, X)."""
    return cigar_sum(cigar, "MDN=X")


def query_length(cigar) -> Column:
    """Bases of the read a CIGAR aligns (M, I, =, X)."""
    return cigar_sum(cigar, "MI=X")


def leading_clip(cigar) -> Column:
    """Total S/H length at the start of a CIGAR."""
    return cigar_sum(F.regexp_extract(col_(cigar), r"^(?:\d+[SH])*", 0), "SH")


def trailing_clip(cigar) -> Column:
    """Total S/H length at the end of a CIGAR."""
    return cigar_sum(F.regexp_extract(col_(cigar), r"(?:\d+[SH])*$", 0), "SH")


def parse_tags(tags) -> Column:
    """Map TAG -> VALUE from a tab-separated `TAG:TYPE:VALUE` string.

    VALUE may itself hold ':' or ','. Items that are not of that shape are
    skipped; a repeated tag keeps its first value.
    """
    items = F.transform(
        F.filter(F.split(F.coalesce(col_(tags), F.lit("")), "\t"),
                 lambda x: F.size(F.split(x, ":", 3)) == 3),
        lambda x: F.struct(F.split(x, ":", 3).getItem(0).alias("k"),
                           F.split(x, ":", 3).getItem(2).alias("v")))
    first = F.filter(items, lambda x, i: F.array_position(F.transform(items, lambda y: y["k"]), x["k"]) == i + 1)
    return F.map_from_entries(first)


def tag_value(tags_map, tag: str) -> Column:
    """Value of one tag, null if absent."""
    return col_(tags_map).getItem(tag)


def tag_int(tags_map, tag: str) -> Column:
    """Integer value of one tag, null if absent or not a number."""
    return col_(tags_map).getItem(tag).try_cast("int")

"""Column expressions over DNA strings and quality strings.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bases the aligner treats as unambiguous.
ACGT = "ACGT"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """Remove one trailing carriage return (files written with CRLF)."""
    return F.regexp_replace(col_(c), "\r$", "")


def complement(c) -> Column:
    """Complement A<->T, C<->G in either case; other characters unchanged."""
    return F.translate(col_(c), "ACGTacgt", "TGCAtgca")


def revcomp(c) -> Column:
    """Reverse complement, case kept, N and other codes kept in place."""
    return F.reverse(complement(c))


def fold_acgtn(c) -> Column:
    """Upper-case and turn every character other than A, C, G, T into N."""
    return F.regexp_replace(F.upper(col_(c)), "[^ACGT]", "N")


def kmer_code(c) -> Column:
    """2-bit code of an ACGT string, first base most significant (A0 C1 G2 T3)."""
    return F.conv(F.translate(col_(c), ACGT, "0123"), 4, 10).cast("long")


def kmer_code_rc(c) -> Column:
    """2-bit code of the reverse complement of an ACGT string."""
    return F.conv(F.reverse(F.translate(col_(c), ACGT, "3210")), 4, 10).cast("long")


def is_acgt(c) -> Column:
    return col_(c).rlike("^[ACGT]+$")


def phred_values(c, offset: int = 33) -> Column:
    """Quality string as an array of integer Phred values."""
    return F.transform(F.split(col_(c), ""), lambda ch: F.ascii(ch) - F.lit(offset))


def shift_quality(c, delta: int) -> Column:
    """Add `delta` to every character code of a quality string."""
    return F.array_join(
        F.transform(F.split(col_(c), ""), lambda ch: F.chr(F.ascii(ch) + F.lit(delta))), "")


def rnd(x) -> Column:
    """The aligner's rounding: trunc(x + 0.499)."""
    return trunc(col_(x) + F.lit(0.499))


def trunc(x) -> Column:
    """Truncate towards zero, as C's cast from double to integer does."""
    x = col_(x)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long")

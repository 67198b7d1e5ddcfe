"""Text expressions: stripping, slugs, sorted distinct lists and flag texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from cell edges: ASCII white space and separators, next line,
# no-break space, Ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_to_null(c: Column) -> Column:
    """Strip white space; an empty result becomes null."""
    s = strip(c)
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def slug(c: Column) -> Column:
    """Lower-case, strip, and replace each run of non-word characters by one '-'."""
    return F.regexp_replace(strip(F.lower(c)), r"(?U)\W+", "-")


def join_sorted(values: Column, sep: str) -> Column:
    """Join an array of strings in ascending binary order; null when the array is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def distinct_list(c: Column, sep: str = "; ") -> Column:
    """Aggregate: sorted distinct non-null values as one text, null when there are none."""
    return join_sorted(F.collect_set(c), sep)


def all_list(c: Column, sep: str = "; ") -> Column:
    """Aggregate: all non-null values, repeats kept, sorted, as one text; null if none."""
    return join_sorted(F.collect_list(c), sep)


def combine_flags(*flags: Column, missing: str = "#", sep: str = "_") -> Column:
    """Join separate quality flags into one text, writing ``missing`` for a null flag.

    Example: '2', null, '1' gives '2_#_1'.
    """
    return F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit(missing)) for f in flags])


def null_safe_key(*parts: Column, sep: str = "|", null_mark: str = "∅") -> Column:
    """Printable key text: parts joined by ``sep``, a null part written as ``null_mark``."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit(null_mark)) for p in parts])

"""Text rules: white-space stripping, zip-prefix padding, category placeholder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes by default: ASCII tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators, space, and the Unicode spaces NEL, NBSP, Ogham space mark,
# en quad through hair space, line and paragraph separators, narrow NBSP,
# medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

UNKNOWN_CATEGORY = "unknown"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is untouched."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def zip_prefix(c: Column | str, width: int = 5) -> Column:
    """Text before the first '.', left-padded with '0' to ``width``; never shortened."""
    head = F.substring_index(strip_ws(c), ".", 1)
    return F.when(F.length(head) < width, F.lpad(head, width, "0")).otherwise(head)


def category_or_unknown(c: Column | str) -> Column:
    """A null category, or the literal text 'nan', becomes 'unknown'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == F.lit("nan")), F.lit(UNKNOWN_CATEGORY)).otherwise(col)


def strip_ws_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE}')"


def zip_prefix_sql(expr: str, width: int = 5) -> str:
    head = f"split_part({strip_ws_sql(expr)}, '.', 1)"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN length({head}) < {width} "
            f"THEN lpad({head}, {width}, '0') ELSE {head} END")


def category_or_unknown_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = 'nan' THEN 'unknown' ELSE {expr} END"

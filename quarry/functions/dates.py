"""Parsing of report dates delivered as text.

Reports carry dates in a handful of layouts. Rather than letting a parser guess, each accepted
layout is recognised by its exact shape and rewritten to ``yyyy-MM-dd`` before a strict parse, so
``2020-02-30`` or ``13/45/2021`` become NULL instead of being rolled over into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

# Accepted report date layouts, in the order they are tried.
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy-MM-dd 00:00:00", "M/d/yy", "MM/dd/yyyy")

_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_ISO_MIDNIGHT = r"^(\d{4})-(\d{2})-(\d{2}) 00:00:00$"
_US_SHORT = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
_US_LONG = r"^(\d{2})/(\d{2})/(\d{4})$"


def _canonical(text: Column) -> Column:
    """Rewrite any accepted layout to yyyy-MM-dd text; NULL when no layout fits."""
    iso = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})( 00:00:00)?$", 1)
    short_y = F.concat(F.lit("20"), F.regexp_extract(text, _US_SHORT, 3))
    short_m = F.lpad(F.regexp_extract(text, _US_SHORT, 1), 2, "0")
    short_d = F.lpad(F.regexp_extract(text, _US_SHORT, 2), 2, "0")
    long_y = F.regexp_extract(text, _US_LONG, 3)
    long_m = F.regexp_extract(text, _US_LONG, 1)
    long_d = F.regexp_extract(text, _US_LONG, 2)
    return (
        F.when(text.rlike(_ISO) | text.rlike(_ISO_MIDNIGHT), iso)
        .when(text.rlike(_US_SHORT), F.concat_ws("-", short_y, short_m, short_d))
        .when(text.rlike(_US_LONG), F.concat_ws("-", long_y, long_m, long_d))
    )


def parse_day(col: Column | str) -> Column:
    """Parse report date text in any accepted layout to a DATE; NULL unless it names a real day.

    The text is trimmed of Unicode white space first. Two-digit years are 20yy.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(_canonical(strip_ws(c)), "yyyy-MM-dd")


def parse_iso_day(col: Column | str) -> Column:
    """Parse text that must be exactly ``yyyy-MM-dd`` (chart dates); anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.when(c.rlike(_ISO), c), "yyyy-MM-dd")

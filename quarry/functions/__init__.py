"""Column expressions: pure functions from Columns to Columns, all JVM-side."""

from quarry.functions.dates import parse_day, parse_iso_day
from quarry.functions.numbers import percent, ratio, round_half_even, round_half_up
from quarry.functions.text import (
    first_artist,
    normalise,
    split_credit,
    strip_ws,
    token_sort,
)

__all__ = [
    "parse_day",
    "parse_iso_day",
    "percent",
    "ratio",
    "round_half_even",
    "round_half_up",
    "first_artist",
    "normalise",
    "split_credit",
    "strip_ws",
    "token_sort",
]

"""Text expressions: white-space stripping, match-key normalisation and credit splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls, separators (no-break and ideographic spaces), NEL and BOM.
_WS = r"[\s\p{Z}\x{0085}\x{001C}-\x{001F}\x{FEFF}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")


def normalise(col: Column | str) -> Column:
    """Match-key form of a text: lower case, every run of characters other than letters (any
    script, accents kept), digits and underscore turned into one space, then trimmed.
    NULL stays NULL."""
    lowered = F.lower(_c(col))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}_]+", " ")
    return F.regexp_replace(spaced, r"^ +| +$", "")


def first_artist(col: Column | str) -> Column:
    """First artist of a catalog credit.

    Credits are list literals such as ``['A', 'B']`` (names holding an apostrophe are
    double-quoted) or bare names. The first list item is taken; a bare name is used whole.
    The result is not normalised.
    """
    c = _c(col)
    items = F.from_json(c, "array<string>", {"allowSingleQuotes": "true"})
    is_list = strip_ws(c).startswith("[")
    return F.when(is_list, F.get(items, 0)).otherwise(c)


# A featuring word standing alone: feat, featuring, ft (each with optional dot) or with, any case,
# with other text before it and white space on both sides. The leftmost one splits the credit.
_TEXT = _WS.replace("[", "[^", 1)
CREDIT = rf"(?is)^({_WS}*{_TEXT}.*?){_WS}(?:feat\.?|featuring|ft\.?|with){_WS}(.*)$"


def split_credit(col: Column | str) -> tuple[Column, Column]:
    """Split a chart credit into (main artist, featured artist) at the leftmost featuring word.

    Both parts are trimmed; an empty featured part is NULL. Without a featuring word the main
    artist is the trimmed credit and the featured artist NULL. A word that begins the credit,
    padded or not, belongs to the name.
    """
    c = _c(col)
    main = F.when(c.rlike(CREDIT), strip_ws(F.regexp_extract(c, CREDIT, 1))).otherwise(strip_ws(c))
    return main, F.nullif(strip_ws(F.regexp_extract(c, CREDIT, 2)), F.lit(""))


def token_sort(col: Column | str) -> Column:
    """Split on spaces, sort the tokens by code point and join them with one space."""
    c = _c(col)
    return F.array_join(F.array_sort(F.filter(F.split(c, " "), lambda t: t != "")), " ")

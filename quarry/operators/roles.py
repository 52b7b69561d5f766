"""Column roles of epidemic tables: which column holds confirmed cases, deaths, dates..."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

# Role names and the aliases searched for in column names, in order.
ROLE_ALIASES: dict[str, tuple[str, ...]] = {
    "confirmed": ("confirmed", "cases", "total_cases"),
    "deaths": ("deaths", "death"),
    "recovered": ("recovered", "recoveries"),
    "population": ("population", "pop"),
    "date": ("date", "report_date"),
    "country": ("country", "location", "country_name"),
}


def detect_roles(
    columns: Sequence[str],
    explicit: Mapping[str, str] | None = None,
    aliases: Mapping[str, Sequence[str]] = ROLE_ALIASES,
) -> dict[str, str | None]:
    """Resolve each role to a column name: an explicit mapping first, then a column whose
    lower-case name equals the role, then the first column (in order) whose lower-case name
    contains one of the role's aliases; NULL when none fits."""
    explicit = dict(explicit or {})
    found: dict[str, str | None] = {}
    lowered = [(c, c.lower()) for c in columns]
    for role, names in aliases.items():
        if role in explicit and explicit[role] in columns:
            found[role] = explicit[role]
            continue
        exact = next((c for c, low in lowered if low == role), None)
        if exact is not None:
            found[role] = exact
            continue
        found[role] = next(
            (c for c, low in lowered if any(a in low for a in names)), None
        )
    return found

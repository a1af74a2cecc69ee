"""Reference SQL (DuckDB dialect) that states what a query returns.

Each `NAME.sql` reads the landed tables as views named after them. A line
`-- @include NAME` (alone or after a comma) pulls in the shared
definitions of `NAME.sql`.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- @include "


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = []
    for line in text.splitlines():
        if _INCLUDE in line:
            prefix, fragment = line.split(_INCLUDE, 1)
            body = [l for l in reference_sql(fragment.strip()).splitlines() if not l.startswith("--")]
            if prefix.strip():
                lines.append(prefix.rstrip())
            lines.extend(body)
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_names() -> list[str]:
    """Queries that have reference SQL (shared fragments excluded)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENTS)


# Files that hold shared definitions rather than a whole query.
FRAGMENTS = ("observations", "silver", "unified", "forecast", "events", "live", "routes", "local_accidents")

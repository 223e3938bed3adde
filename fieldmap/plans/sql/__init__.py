"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is a query over the input tables registered as
views under their table names.  The tests run them with DuckDB and compare
with the Spark jobs; they are specifications, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""Reference SQL (DuckDB dialect) stating what some results contain.

Each ``<result>.sql`` file beside this module computes the result of the job
of the same name over views named after the tables.  Tests run the SQL and the
Spark job over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Result name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

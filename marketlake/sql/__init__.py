"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``{job}.sql`` file reads the exports as views named after their tables and
is written independently of the Spark plan, for example with ``NOT EXISTS`` where
the job uses first-day aggregates.  Tests run it next to the job and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has a reference query."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

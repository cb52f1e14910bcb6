"""Reference SQL for DuckDB, one ``.sql`` file per query beside the code that computes it.

Each file is a plain query over the tables ``worklist``, ``lookup_responses`` and
``company_snapshots``, written independently of the Spark code (window functions and joins where
the Spark code aggregates), so the two can be compared.

Many queries start from the same common table expressions. The line ``-- with registry_records``
stands for those of ``registry_records.sql`` (the chosen answers), ``-- with record steps`` for those
of ``record_steps.sql`` (their typed records, activity labels and merge), and ``-- with backfill steps``
for those of ``backfill_steps.sql`` (the listed keys, failed dates, built rows and whole history).
"""

from __future__ import annotations

from pathlib import Path

SHARED = {
    "-- with backfill steps\n": "backfill_steps.sql",
    "-- with registry_records\n": "registry_records.sql",
    "-- with record steps\n": "record_steps.sql",
}
_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "sources", "plans", "streaming")

# Queries whose result is, by design, exactly that of another query.
SAME_RESULT = {
    "landing_compaction": "dedupe_landed_responses",
    "stream_company_snapshots": "company_snapshot",
    "stream_lookup_outcomes": "lookup_outcomes",
    "write_snapshot_static": "company_snapshot",
}


def reference_sql(name: str) -> str:
    """The reference SQL of a query, by query name."""
    name = SAME_RESULT.get(name, name)
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            for line, shared in SHARED.items():
                text = text.replace(line, (_ROOT / shared).read_text())
            return text
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    files = {p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql")}
    return sorted(files | set(SAME_RESULT))

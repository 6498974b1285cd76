"""Expected-result SQL for the jobs, as DuckDB queries over the input tables.

Each job whose result can be stated exactly has a ``<job>.sql`` file beside
this module, written against views named like the input tables
(``exclusion_rows``, ``snapshot_files``, ``authority_lines``). The tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def oracle_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()

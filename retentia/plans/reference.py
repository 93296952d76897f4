"""Reference SQL of the reports, for DuckDB with the stored tables registered as views.

Each ``sql/<report>.sql`` states, for the reports' default parameters, what the report of the
same name in :mod:`retentia.plans.reports` returns. It is written independently of the Spark
plans (range joins instead of grid arithmetic, conditional sums instead of a pivot) and is
used to test them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
#: However a delivery is loaded, the store holds the same events afterwards.
SAME_RESULT = {"incremental_ingest_by_file": "ingest_action_files", "stream_ingest_actions": "ingest_action_files"}


def load_all() -> dict[str, str]:
    found = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return found | {name: found[same] for name, same in SAME_RESULT.items()}

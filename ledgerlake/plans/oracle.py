"""Reference SQL for DuckDB, one statement per query that SQL can state.

Each ``sql/<query>.sql`` file is the final SELECT of one query; it reads the
silver and gold tables defined as common table expressions in
``sql/ledger_tables.sql``, which derive them from the landed feed tables
(``deposit_feed``, ``withdrawal_feed``, ``user_event_feed``, ``level_feed``,
``user_registry``). Tests run these statements in DuckDB and compare them
with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "ledger_tables"


def with_prelude(body: str) -> str:
    """A final SELECT over the ledger tables, made into one complete statement."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text().strip().rstrip(";")
    return f"{prelude}\n{body.strip().rstrip(';')}"


def statement(name: str) -> str:
    """Complete DuckDB statement for one query."""
    return with_prelude((SQL_DIR / f"{name}.sql").read_text())


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}

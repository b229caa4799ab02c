"""DuckDB statements of what queries return, kept as .sql files beside the queries.

Each ``<query>.sql`` file in this folder is one SELECT over the input tables
registered as views under their own names (acct_transaction, acct_alert,
acct_predict, model_score). Tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """{query name: SQL text} for every .sql file of this folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""SQL restatements of queries, one .sql file per query, for checking results with DuckDB.

Each statement reads the credit tables as views named after them and states what its
query returns, independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """{query name: SQL text} for every .sql file in this folder."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out

"""DuckDB SQL that states what some jobs return, keyed by job name.

Each statement runs over the raw tables registered as views under their
names (`track_catalog`, `play_messages`, ...). The statements live beside the
jobs they describe; this module only gathers them.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from . import oracle_sql_catalog, oracle_sql_listening, oracle_sql_logs

    out: dict[str, str] = {}
    for module in (oracle_sql_catalog, oracle_sql_listening, oracle_sql_logs):
        out.update(module.STATEMENTS)
    return out

"""SQL expression text for Spark.

Report plans are built from SQL expression strings (``F.expr``,
``selectExpr``): Spark parses each string in one call, where composing the
same expression from Column objects costs one round trip between Python and
the JVM per function, which dominates planning time for wide projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence


def quote(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value, sql_type: str) -> str:
    """SQL literal of a Python value with the given Spark SQL type."""
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if sql_type.upper().startswith("ARRAY<"):
        inner = sql_type[6:-1]
        items = ", ".join(literal(v, inner) for v in value)
        return f"CAST(array({items}) AS {sql_type})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ {quote(value.strftime('%Y-%m-%d %H:%M:%S'))}"
    if isinstance(value, dt.date):
        return f"DATE {quote(value.isoformat())}"
    if isinstance(value, str):
        return f"CAST({quote(value)} AS {sql_type})"
    return f"CAST({value!r} AS {sql_type})"


def columns(names: Sequence[str]) -> str:
    return ", ".join(ident(n) for n in names)

"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: Column | str) -> list[Column]:
    """Return columns for ``select`` or ``agg``, each aliased to its keyword argument name."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over string values. Null input evaluates to false rather than null."""
    return f"({column} IN ({', '.join(map(quoted, values))})) IS TRUE"


def all_not_null_sql(*columns: str) -> str:
    """Build a SQL predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def content_digest_sql(columns: Iterable[str]) -> str:
    """Build a SQL aggregate that computes an order-independent checksum of the rows."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in sorted(columns))
    return f"coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))), 0)"

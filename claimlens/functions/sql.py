"""Helpers for building SQL literals and applying named SQL expressions to a DataFrame."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def double(value: float) -> str:
    """Build a DOUBLE literal. Spark would parse a bare ``0.02`` as DECIMAL."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Build a STRING literal. Also escape ``${name}``, since Spark substitutes variables even inside quotes."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of STRING literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into ``rows``, whose values may reference input columns."""
    return f"inline(array({', '.join(named_struct(**row) for row in rows)}))"


def case_when(selector: str, cases: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that matches ``selector`` against the string keys of ``cases``."""
    branches = " ".join(
        f"WHEN {text(value)} THEN {sql}" for value, sql in cases.items()
    )
    return f"CASE {selector} {branches} ELSE {default} END"


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Return an ``expr AS name`` select expression for each column."""
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns.

    Expressions can reference columns added earlier in the same call, but replaced columns resolve to their old values.
    """
    replaced_cols = [name for name in df.columns if name in columns]
    passthrough_expr = (
        f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*"
    )
    return df.selectExpr(passthrough_expr, *alias_exprs(columns))


def aggregate_by(
    df: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute named aggregates per group, or a single row of global aggregates if ``by`` is empty."""
    return df.groupBy(*by).agg(*map(expr, alias_exprs(aggregates)))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute or join.

    Catalyst pushes a regular filter below a projection by inlining the column's expression at every reference, so
    filtering on a rate over parsed cells reparses each cell many times. Generators are not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")

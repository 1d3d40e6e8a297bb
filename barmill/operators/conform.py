"""Enforce a table's declared schema. Rows that violate a constraint are rejected; values are never truncated."""

import operator
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from barmill.functions.evaluation import evaluate_once
from barmill.functions.indicators import nan_to_null
from barmill.schemas import TableSpec


class _ConstraintCheck(NamedTuple):
    column: str
    reason: str
    broken: Column


def _overflow_limit(dtype: DecimalType) -> float:
    """Return the smallest magnitude that overflows the decimal type after rounding."""
    return float(
        10 ** (dtype.precision - dtype.scale) - Decimal(5).scaleb(-dtype.scale - 1)
    )


def _build_checks(spec: TableSpec) -> Iterator[_ConstraintCheck]:
    for field in spec.schema:
        value = col(field.name)
        if isinstance(field.dataType, DecimalType):
            value = nan_to_null(value)
            yield _ConstraintCheck(
                field.name, "overflow", F.abs(value) >= _overflow_limit(field.dataType)
            )
        if field.name in spec.max_lengths:
            yield _ConstraintCheck(
                field.name, "too_long", length(value) > spec.max_lengths[field.name]
            )
        if not spec.allows_null(field.name):
            yield _ConstraintCheck(field.name, "missing", value.isNull())


def with_rejection_flag(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``refused`` flag for rows that violate any table constraint, and add missing table columns as nulls."""
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in spec.schema
        if field.name not in df.columns
    }
    padded_df = df.withColumns(missing)
    decimals = {
        field.name: col(field.name)
        for field in spec.schema
        if isinstance(field.dataType, DecimalType)
    }
    evaluated_df = padded_df.select(
        *(name for name in padded_df.columns if name not in decimals),
        evaluate_once(**decimals)
    )
    has_violation = reduce(
        operator.or_, (check.broken for check in _build_checks(spec))
    )
    return evaluated_df.withColumn("refused", coalesce(has_violation, lit(False)))


def accepted_rows(flagged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows not flagged by ``with_rejection_flag``, cast to the declared types; NaN becomes null."""
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in spec.schema
    }
    return flagged_df.filter("NOT refused").drop("refused").withColumns(casts)


def find_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key and violated constraint, with ``column_name``, ``reason`` and any overflowing ``value``."""
    violations = [
        when(
            check.broken,
            struct(
                lit(check.column).alias("column_name"),
                lit(check.reason).alias("reason"),
                (col(check.column) if check.reason == "overflow" else lit(None))
                .cast("double")
                .alias("value"),
            ),
        )
        for check in _build_checks(spec)
    ]
    rejected_df = with_rejection_flag(df, spec).filter("refused")
    return rejected_df.select(*spec.keys, inline(array_compact(array(*violations))))

"""Reconcile stored Gold with a serving table to detect manual edits and rows lost during loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from barmill import schemas
from barmill.functions.indicators import nan_to_null
from barmill.functions.rounding import round_half_up
from barmill.operators.conform import with_rejection_flag

MATCH_STATUS = "agrees"
STATUSES = (MATCH_STATUS, "different", "missing", "refused", "extra")

_COMPARED_COLUMNS = schemas.GOLD.columns[schemas.GOLD.columns.index("close") :]
_SERVING_DECIMAL_PLACES = 4


def _to_serving_value(name: str) -> Column:
    """Normalize a column as the serving load does: round doubles to four decimal places and replace NaN with null."""
    if schemas.GOLD.schema[name].dataType != DoubleType():
        return col(name)
    return round_half_up(
        nan_to_null(col(name).cast("double")), _SERVING_DECIMAL_PLACES
    ).alias(name)


def reconcile_by_key(gold: DataFrame, serving: DataFrame) -> DataFrame:
    """Return every key in either table with one of ``STATUSES``, its ``differing_columns`` and both close prices.

    Only columns present in both tables are compared. A key found only in Gold is 'refused' if its row violates the
    declared table's constraints and so could not have been loaded, and 'missing' otherwise.
    """
    common_columns = [name for name in _COMPARED_COLUMNS if name in serving.columns]

    def select_for_comparison(
        df: DataFrame, label: str, *extra_columns: str
    ) -> DataFrame:
        values = struct(*map(_to_serving_value, common_columns)).alias(label)
        return df.select(
            "date",
            "ticker",
            values,
            col("close").cast("double").alias(f"{label}_close"),
            *extra_columns,
        )

    flagged_gold = select_for_comparison(
        with_rejection_flag(gold, schemas.SERVING), "gold", "refused"
    )
    joined = flagged_gold.join(
        select_for_comparison(serving, "serving"), ["date", "ticker"], "full"
    )
    mismatch_exprs = [
        when(~col("gold")[name].eqNullSafe(col("serving")[name]), name)
        for name in common_columns
    ]
    differing_columns = when(
        isnotnull("gold") & isnotnull("serving"),
        nullif(concat_ws(",", *mismatch_exprs), lit("")),
    )
    status = (
        when(isnull("gold"), "extra")
        .when(isnull("serving"), when(col("refused"), "refused").otherwise("missing"))
        .when(isnotnull("differing_columns"), "different")
        .otherwise(MATCH_STATUS)
    )
    return joined.withColumn("differing_columns", differing_columns).select(
        "date",
        "ticker",
        status.alias("status"),
        "differing_columns",
        "gold_close",
        "serving_close",
    )


def filter_mismatches(reconciled: DataFrame) -> DataFrame:
    """Filter the output of ``reconcile_by_key`` to mismatched keys."""
    return reconciled.filter(col("status") != MATCH_STATUS)


def count_statuses(reconciled: DataFrame) -> dict[str, int]:
    """Count keys by status."""
    return dict.fromkeys(STATUSES, 0) | dict(
        reconciled.groupBy("status").count().collect()
    )

"""Back-adjust price history to remove the discontinuities caused by later splits and dividends."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from barmill.functions.indicators import nan_to_null
from barmill.operators.bars import current_bars
from barmill.operators.filters import latest_date
from barmill.schemas import PRICES


def _adjustment_factors_by_date(actions: DataFrame, as_of_date: Column) -> DataFrame:
    """Collect each ticker's price and split factors per ex-date up to ``as_of_date``, using the latest actions."""
    factor = col("price_factor")
    latest = actions.groupBy("ticker", "ex_date", "kind").agg(
        max_by(factor, "action_id").alias("price_factor")
    )
    valid = latest.filter(
        (col("ex_date") <= as_of_date) & (nan_to_null(factor) > 0) & (factor < math.inf)
    )
    split = when(col("kind") == "split", factor).otherwise(1.0)
    daily = valid.groupBy("ticker", "ex_date").agg(
        F.product(factor).alias("price"), F.product(split).alias("split")
    )
    return daily.groupBy("ticker").agg(
        sort_array(collect_list(struct("ex_date", "price", "split"))).alias("factors")
    )


def _with_adjusted_prices(silver: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the current bars with prices multiplied by ``factor``, whose split component is ``split_factor``.

    A stored bar already reflects the corporate actions up to its run date, so only later ones apply.
    """

    def cumulative_factor(field: str) -> Column:
        product = aggregate(
            f"pending.{field}", lit(1.0), lambda acc, factor: acc * factor
        )
        return coalesce(product, lit(1.0))

    return (
        current_bars(silver)
        .join(
            _adjustment_factors_by_date(actions, latest_date(silver)), "ticker", "left"
        )
        .withColumn(
            "pending",
            F.filter(
                "factors", lambda entry: entry.ex_date > greatest("date", "run_date")
            ),
        )
        .withColumns(
            {
                "factor": cumulative_factor("price"),
                "split_factor": cumulative_factor("split"),
            }
        )
        .withColumns({name: col(name) * col("factor") for name in PRICES})
    )


def readjusted_history(silver: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the current bars back-adjusted without rounding, each with its price adjustment ``factor``."""
    volume = try_divide("volume", "split_factor").alias("volume")
    return _with_adjusted_prices(silver, actions).select(
        "date", "ticker", "factor", *PRICES, volume
    )


def adjusted_bars(silver: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the current bars back-adjusted with integer volumes, usable as input to any bar calculation."""
    split_factor = col("split_factor")
    adjusted_volume = when(
        split_factor != 1,
        F.round(try_divide("volume", split_factor)).try_cast("bigint"),
    )
    volume = coalesce(adjusted_volume, "volume").alias("volume")
    return _with_adjusted_prices(silver, actions).select(
        "date", "ticker", *PRICES, volume
    )

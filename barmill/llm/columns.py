"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(F.col("text").cast("string")), lit("")).alias(
        "text"
    )


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a join key that distinguishes rows with duplicate or null ids, provided their texts differ."""
    return struct(document_id(), xxhash64("text").alias("text_hash")).alias("document")


def add_working_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and rename the input columns by position (``_0``, ``_1``, ...) to avoid collisions."""
    positional_names = [f"_{i}" for i in range(len(input_df.columns))]
    return input_df.select("*", *working_cols.values()).toDF(
        *positional_names, *working_cols
    )


def restore_columns(
    working_df: DataFrame, input_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo ``add_working_columns``. Each of ``result_cols`` replaces the column of the same name or is appended."""
    names = [name.lower() for name in input_df.columns]
    restored = [
        result_cols.get(names[i], F.col(f"_{i}")).alias(name)
        for i, name in enumerate(input_df.columns)
    ]
    return working_df.select(
        *restored,
        *(col.alias(name) for name, col in result_cols.items() if name not in names),
    )

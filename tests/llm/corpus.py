"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns or need quoting in Spark.
CONFLICTING_COLUMNS = (
    "document",
    "digest",
    "path",
    "key",
    "label",
    "rank",
    "block",
    "lines",
    "found",
    "_0",
    "_word",
    "a.b",
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def tokenize(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows covering null, empty, blank and very long texts, a duplicate row, and a null id."""
    texts = [
        None,
        "",
        " \t\n\r\n",
        "x" * 50_000,
        random_text(first_id, 20_000),
        "Straße 𝄞 \x00 İ",
    ]
    duplicate_row = (first_id + len(texts), random_text(first_id + 1, 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, random_text(first_id + 2, 70)),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_columns: Sequence[str] = CONFLICTING_COLUMNS,
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, coalesce to three partitions and add ``extra_columns``.

    Omitted trailing fields are null.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .select("*", *(lit("own").alias(name) for name in extra_columns))
    )


def assert_extra_columns_preserved(
    rows: Sequence, extra_columns: Sequence[str] = CONFLICTING_COLUMNS
) -> None:
    assert {row[name] for row in rows for name in extra_columns} == {"own"}

"""Tests for the shared join helpers (parity with regular joins, skew handling) and connected components."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from barmill.llm.tables import bloom_left_join, lookup_join, bloom_semi_join
from barmill.llm.union_find import connected_components
from barmill.session import preferring


def test_lookup_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("barmill.llm.tables.BROADCAST_ROWS", 1)
    monkeypatch.setattr("barmill.llm.tables.HARMLESS_USES", 10)
    df = spark.range(9000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 600) AS key"
    )
    lookup_df = df.where("key != 1").groupBy("key").agg(count("*").alias("uses"))
    with preferring(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = (
            lookup_join(df, lookup_df, "key", "uses")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(actual["id"]) == list(range(9000))
    assert list(actual["uses"].fillna(0)) == [
        {-1: 3000, 1: 0}.get(key, 15) for key in actual["key"]
    ]
    assert actual["task"].value_counts().max() < 1600


def test_bloom_joins_match_regular_joins_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr("barmill.llm.tables.FILTER_WORDS", 1)
    df = spark.range(200, numPartitions=2).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(5, 200, 5, 1).selectExpr("id AS key", "-id AS value")
    expected = {
        key or None: -key if key and key % 5 == 0 else None for key in range(200)
    }
    assert sorted(
        bloom_left_join(df, lookup_df, "key").collect(), key=lambda row: row.key or 0
    ) == list(expected.items())
    assert sorted(
        row.key for row in bloom_semi_join(df, lookup_df, "key").collect()
    ) == list(range(5, 200, 5))


@pytest.mark.parametrize("links_at_once", [4, 1000])
def test_connected_components_of_chain_and_pair(spark, links_at_once):
    chain = [7 * step % 12 for step in range(12)]
    edges = [*zip(chain, chain[1:]), (21, 20), (20, 21), (30, 30), (31, None)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    with preferring(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        roots = dict(connected_components(edges_df, links_at_once).collect())
    assert roots == dict.fromkeys(range(1, 12), 0) | {21: 20}

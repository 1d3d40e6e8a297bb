"""Replay a stored table through a streaming job, for example to backfill the job's tables from historical data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, floor, lit
from pyspark.sql.streaming import StreamingQuery

from barmill.session import scratch_folder
from barmill.sources.folders import Folder

NUM_DELIVERIES = 3


def _write_deliveries(df: DataFrame, staging_folder: Folder, deliveries: int) -> None:
    """Write ``df`` as ``delivery=N`` partitions covering equal ``run_date`` ranges, with about one file per core each."""
    min_run_date, max_run_date, row_count = df.agg(
        F.min("run_date"), F.max("run_date"), count("*")
    ).first()
    if not row_count:
        return
    delivery = floor(
        datediff("run_date", lit(min_run_date))
        * deliveries
        / ((max_run_date - min_run_date).days + 1)
    )
    num_files = deliveries * df.sparkSession.sparkContext.defaultParallelism
    deliveries_df = df.withColumn("delivery", delivery)
    staging_folder.write(
        deliveries_df,
        "parquet",
        ["delivery"],
        keep_others=False,
        maxRecordsPerFile=math.ceil(row_count / num_files),
    )


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all of ``df`` through a new streaming job in ``run_date`` order, waiting for each delivery to be processed.

    ``start_query`` is called once per delivery, so the job resumes from its checkpoint each time.
    """
    spark = df.sparkSession
    staging_folder, input_folder = (
        Folder(spark, scratch_folder(spark, label)) for label in ("packed", "inbox")
    )
    _write_deliveries(df, staging_folder, deliveries)
    for partition in filter(
        staging_folder.exists, (f"delivery={index}" for index in range(deliveries))
    ):
        staging_folder.hand_over(partition, input_folder)
        start_query(
            spark.readStream.schema(df.schema).parquet(
                input_folder.root, recursiveFileLookup=True
            )
        ).awaitTermination()

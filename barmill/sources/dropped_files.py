"""Read externally delivered CSV files, one per ticker and run date, as provider responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros, xxhash64

from barmill import schemas
from barmill.functions.clock import from_micros
from barmill.sources.run_folders import with_run_date

_SCHEMA = "body string, ticker string, year int, month int, day int"


def read_dropped_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one successful response per file under ``root/ticker=T/year=YYYY/month=MM/day=DD``.

    Spark's CSV reader binds columns by position, so it would swap values in files with a different
    column order. Reading files as responses lets ingestion parse each one using its own header. The
    file's modification time is used as the fetch timestamp.
    """
    files = spark.read.schema(_SCHEMA).text(
        root, wholetext=True, pathGlobFilter="*.csv"
    )
    responses = files.withColumns(
        {
            "fetch_id": xxhash64("_metadata.file_path"),
            "attempt": lit(1),
            "fetched_at": from_micros(unix_micros("_metadata.file_modification_time")),
            "error": lit(None).cast("string"),
        }
    )
    return with_run_date(responses).select(*schemas.RESPONSES.names)

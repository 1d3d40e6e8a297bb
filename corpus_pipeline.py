"""Five-stage pipeline that turns a raw corpus into packed training sequences, writing each stage's output to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from barmill.llm.byte_bpe import default_vocabulary_path
from barmill.llm.language_id import fit_languages, identify_languages
from barmill.llm.line_windows import remove_repeated_windows
from barmill.llm.mixing import mix_documents
from barmill.llm.near_duplicates import drop_near_duplicates
from barmill.llm.packing import pack_documents
from barmill.llm.queries import read_documents
from barmill.llm.recipe import RECIPE, with_domain
from barmill.session import scratch_folder

# Every stage except the last returns exactly these columns. See each operator's docstring for edge-case handling.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Executors hold several copies of each batch off-heap and retain that memory between stages.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null ``lang`` labels with the prediction.

    The model is trained on the labelled documents, so every document is rejected if the corpus has no labels.
    """
    _configure_arrow_batch_size(spark)
    identified_df = identify_languages(docs, fit_languages(docs)).filter(
        "NOT ambiguous"
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, recompute ``n_chars``, and drop documents left blank as a result."""
    has_removed_lines = col("n_lines_removed") > 0
    deduplicated_df = remove_repeated_windows(docs).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents transitively by 80% five-word shingle overlap and keep the lowest id in each cluster."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the recipe's weights. Each document appears once per epoch that samples it, possibly zero times."""
    return mix_documents(with_domain(docs.select(*DOCUMENT_COLUMNS)), RECIPE).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences, returning one row per chunk with its token ids and position."""
    _configure_arrow_batch_size(spark)
    return pack_documents(docs, default_vocabulary_path())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing each stage's output on through a shared scratch folder."""
    folder = scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Queries that run each corpus operator with its production settings on a full table in ``sf_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, transform, when

from barmill.llm.byte_bpe import default_vocabulary_path
from barmill.llm.exact_search import top_k
from barmill.llm.language_id import fit_languages, identify_languages
from barmill.llm.language_model import score_documents
from barmill.llm.line_windows import remove_repeated_windows
from barmill.llm.mixing import mix_documents
from barmill.llm.near_duplicates import near_duplicate_classes
from barmill.llm.packing import pack_documents
from barmill.llm.recipe import RECIPE, with_domain
from barmill.llm.repeated_passages import remove_repeated_passages


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to the recipe's weights, returning one row each time a document is sampled."""
    return mix_documents(with_domain(read_documents(spark, sf_dir)), RECIPE)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document any run of three or more lines that occurs earlier in the corpus."""
    return remove_repeated_windows(read_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    packed = pack_documents(read_documents(spark, sf_dir), default_vocabulary_path())
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 80% of the corpus."""
    return score_documents(
        read_documents(spark, sf_dir), training=_assign_fold(5) != 1
    ).scores


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster, transitively linking those that share 80% of their word bigrams."""
    return near_duplicate_classes(read_documents(spark, sf_dir), shingle_words=2)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the corpus."""
    documents = read_documents(spark, sf_dir).select(
        "doc_id", "text", "lang", (_assign_fold(4) == 2).alias("held_out")
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long lines and passages that occur earlier in the corpus, and report each document's removed spans."""
    return remove_repeated_passages(read_documents(spark, sf_dir))

"""Cluster near duplicates using MinHash LSH with tensored banding, verifying every link on the full shingle sets.

1. Documents with identical shingle sets are linked by digest, and only the one with the lowest ID proceeds to LSH.
2. Table keys are built from pairs of half keys. A half key that is unique to one document can't cause a collision,
   so most documents emit no keys.
3. Each document is compared with the earlier document (pivot) whose buckets it shares most often. This connects a group
   of near duplicates of any size with one comparison per member.
4. If a bucket still spans multiple clusters, all cross-cluster candidate pairs are compared. Bucket size is not capped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from barmill.llm.arrays import to_binary_array, slice_batches, to_list_array
from barmill.llm.columns import (
    document_id,
    restore_columns,
    add_working_columns,
    sanitized_text,
)
from barmill.llm.link_checks import verify_candidate_links
from barmill.llm.minhash import Banding, shingle_sets
from barmill.llm.tables import (
    bloom_left_join,
    materialize_with_join_hint,
    lookup_join,
    bloom_semi_join,
    settle,
)
from barmill.llm.union_find import connected_components

_SLICE_BYTES = 4 << 20
_DOCUMENTS_PER_TASK = 10_000


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            keys = banding.half_keys(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "shingles": to_binary_array(shingles, offsets),
                    "half_keys": to_list_array(
                        keys.ravel(), np.arange(len(offsets)) * keys.shape[1]
                    ),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id long, n_shingles long, shingles binary, half_keys array<long>",
    )


def _lsh_table_keys(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Return ``doc_id`` and ``key`` for each table where both halves of the document's key occur in other documents."""
    half_keys = signatures.select(
        "doc_id", posexplode("half_keys").alias("place", "half")
    )
    half_keys = half_keys.select(
        "doc_id", (col("place") < banding.halves).alias("is_left"), "half"
    )
    collision_counts = (
        half_keys.groupBy("half").agg(count("*").alias("uses")).filter("uses > 1")
    )
    shared_half_keys = lookup_join(half_keys, collision_counts, "half", "uses").filter(
        "uses IS NOT NULL"
    )
    half_keys_by_doc = shared_half_keys.groupBy("doc_id").agg(
        collect_set(when(col("is_left"), col("half"))).alias("lefts"),
        collect_set(when(~col("is_left"), col("half"))).alias("rights"),
    )
    candidates = settle(
        half_keys_by_doc.filter("size(lefts) * size(rights) > 0"), _DOCUMENTS_PER_TASK
    )
    left_exploded = candidates.withColumn("left", explode("lefts"))
    return left_exploded.withColumn("right", explode("rights")).select(
        "doc_id", xxhash64("left", "right").alias("key")
    )


def _bucket_members(keys: DataFrame) -> DataFrame:
    """Count the non-singleton ``buckets`` per ``pivot`` and ``doc_id``, where a bucket's pivot is its lowest ID."""
    buckets = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = lookup_join(keys, buckets, "key", "size").filter("pivot IS NOT NULL")
    return members.groupBy("pivot", "doc_id").agg(count("*").alias("buckets"))


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count. Ties are broken by hash, since a struct key would need a sort."""
    return max_by(value_col, col(count_col) + F.hash(value_col) / 2**32)


def _likeliest_pairs(members: DataFrame) -> DataFrame:
    """Build candidate groups that pair each document with its most frequent pivot."""
    top_pivot = _most_frequent("pivot", "buckets")
    assignments = (
        members.filter("doc_id != pivot")
        .groupBy("doc_id")
        .agg(top_pivot.alias("group"))
    )
    group_members = assignments.select(
        "group", explode(array("group", "doc_id")).alias("doc_id")
    ).distinct()
    return group_members.selectExpr(
        "group", "doc_id", "doc_id AS label", "doc_id != group AS core"
    )


def _unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build candidate groups from buckets spanning multiple clusters, combining those with the same largest cluster."""
    labelled = members.join(roots, "doc_id", "left").selectExpr(
        "pivot", "doc_id", "coalesce(root, doc_id) AS label"
    )
    cluster_sizes = labelled.groupBy("pivot", "label").agg(count("*").alias("size"))
    pivot_stats = cluster_sizes.groupBy("pivot").agg(
        _most_frequent("label", "size").alias("group"),
        count("*").alias("classes"),
        F.sum("size").alias("members"),
    )
    unresolved = lookup_join(
        labelled, pivot_stats.filter("classes > 1"), "pivot", "members"
    ).filter("group IS NOT NULL")
    return unresolved.selectExpr(
        "group", "doc_id", "label", "label = group AS core"
    ).distinct()


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    tile_shingles: int = 1 << 20,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the connected
    component) and ``kept`` (whether that is the row's own ID). The default banding has a false negative rate of 6e-6 at
    similarity 0.8 and 4e-8 at 0.85; lower thresholds need a different banding. Each task holds about two tiles of
    ``tile_shingles`` shingles.

    Text that is null or has no words is never linked, and long text is not truncated. The threshold is inclusive. Rows
    with the same ID are treated as one document with the links of all its texts. Rows with a null ID are never linked
    and are kept with a null ``component_id``. Empty input gives empty output. Other columns are ignored.
    """
    texts = documents.select(document_id(), sanitized_text())
    digest = struct(xxhash64("shingles"), xxhash64("n_shingles", "shingles"))
    signatures = (
        _compute_signatures(texts, shingle_words, banding)
        .withColumn("digest", digest)
        .drop("shingles")
    )
    signatures = settle(signatures, _DOCUMENTS_PER_TASK)
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_stats = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    flagged = settle(
        lookup_join(linkable, digest_stats.filter("copies > 1"), "digest", "copies"),
        _DOCUMENTS_PER_TASK,
    )
    exact_links = flagged.select("doc_id", "original")
    deduplicated = flagged.filter("original IS NULL OR original = doc_id")

    members = settle(_bucket_members(_lsh_table_keys(deduplicated, banding)))
    candidate_signatures = settle(
        _compute_signatures(
            bloom_semi_join(texts, members, "doc_id"), shingle_words, banding
        ),
        _DOCUMENTS_PER_TASK,
    )

    def merge_components(known_links: DataFrame, groups: DataFrame) -> DataFrame:
        links = known_links.union(
            verify_candidate_links(
                groups, candidate_signatures, banding, threshold, tile_shingles
            )
        )
        return materialize_with_join_hint(
            connected_components(links).toDF("doc_id", "root")
        )

    roots = merge_components(exact_links, _likeliest_pairs(members))
    clusters = signatures.join(
        merge_components(roots, _unresolved_groups(members, roots)), "doc_id", "left"
    )
    return clusters.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the full rows that ``near_duplicate_classes`` keeps. Rows sharing an ID are kept or dropped together."""
    duplicates = settle(
        near_duplicate_classes(documents, shingle_words, threshold)
        .filter("NOT kept")
        .distinct()
    )
    flagged = bloom_left_join(
        add_working_columns(documents, doc_id=document_id()),
        duplicates.select("doc_id", "kept"),
        "doc_id",
    )
    return restore_columns(flagged.filter("kept IS NULL"), documents)

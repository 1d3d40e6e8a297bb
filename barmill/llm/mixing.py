"""Mix sources to target weights by hierarchical budget allocation, using only built-in DataFrame functions.

Documents are grouped into the leaves of a tree, usually by domain, language and source. The token budget is allocated
top-down: each node splits its budget among its children by weight, and a child's shortfall is redistributed to its
siblings. It moves to the parent's siblings only when all siblings are at capacity. Each leaf then samples its documents
in epochs, each with its own seeded order, until its budget is spent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    lag,
    least,
    lit,
    md5,
    posexplode,
    regexp_count,
    substring,
    when,
    xxhash64,
)

from barmill.llm.columns import restore_columns, add_working_columns
from barmill.llm.tables import (
    materialize_with_join_hint,
    lookup_join,
    settle,
    materialize_and_count,
)

# Each pass narrows a leaf's sampling cutoff to one of 256 buckets, until that bucket is small enough to sort.
_DIGITS_PER_PASS = 2
_SAMPLING_KEY_DIGITS = 32
SORTED_ROWS = 10_000


@dataclass(frozen=True)
class Level:
    """A level of the tree: the column that names its nodes, and the nodes' weights relative to their siblings.

    Unlisted and null names get the weight ``others``. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.others, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight_of(self, name: Column) -> Column:
        """Return the weight of the node called ``name``."""
        cases = [
            when(name == node, float(weight)) for node, weight in self.weights.items()
        ]
        return coalesce(*cases, lit(float(self.others)))


@dataclass(frozen=True)
class Recipe:
    """A target mix of ``tokens`` tokens, defaulting to the corpus size. Each document is sampled at most
    ``max_epochs`` times, so the mix falls short if the corpus is too small even with repetition.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0


def word_tokens() -> Column:
    """Estimate a document's token count without a tokenizer: its word count plus one end-of-document token."""
    return (
        coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")
        + 1
    )


def _before(column: str, order: Window) -> Column:
    return F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _allocate_child_budgets(
    parents: DataFrame, leaves: DataFrame, level: Level, depth: int
) -> DataFrame:
    """Split the parents' budgets by water-filling, returning ``path`` and ``budget`` for the nodes at ``depth``.

    Children saturate in order of capacity per unit weight. Each gives a candidate rate that assumes only the preceding
    children are saturated; the highest candidate is the rate that spends the parent's budget exactly.
    """
    nodes = leaves.groupBy(F.slice("path", 1, depth).alias("node")).agg(
        F.sum("capacity").alias("capacity")
    )
    children = nodes.withColumns(
        {
            "path": F.slice("node", 1, depth - 1),
            "weight": level.weight_of(element_at("node", depth)),
        }
    ).join(materialize_with_join_hint(parents), "path")
    sibling_window = Window.partitionBy("path")
    capacity_per_weight = col("capacity") / col("weight")
    asc_window = sibling_window.orderBy(capacity_per_weight, "node")
    desc_window = sibling_window.orderBy(capacity_per_weight.desc(), desc("node"))
    rate = (col("budget") - _before("capacity", asc_window)) / F.sum("weight").over(
        desc_window
    )
    allocations = children.withColumn("rate", rate).withColumn(
        "share", least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    )
    # Round the running total so that the siblings' integer budgets still sum to their parent's.
    running_totals = allocations.withColumn(
        "so_far", F.round(F.sum("share").over(asc_window)).cast("long")
    )
    budget = col("so_far") - lag("so_far", 1, 0).over(asc_window)
    return running_totals.select(col("node").alias("path"), budget.alias("budget"))


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` to ``leaves``, which has a ``path`` of node names and a ``tokens`` count.

    Leaves with no tokens, or with a zero-weight node on their path, are dropped.
    """
    root = leaves.agg(
        (F.sum("tokens") if recipe.tokens is None else lit(recipe.tokens)).alias(
            "budget"
        )
    )
    budgets = root.withColumn("path", array().cast("array<string>"))
    eligible_leaves = leaves.filter("tokens > 0").withColumn(
        "capacity", col("tokens") * recipe.max_epochs
    )
    for depth, level in enumerate(recipe.levels, 1):
        eligible_leaves = eligible_leaves.filter(
            level.weight_of(element_at("path", depth)) > 0
        )
    for depth, level in enumerate(recipe.levels, 1):
        budgets = _allocate_child_budgets(budgets, eligible_leaves, level, depth)
    return leaves.join(materialize_with_join_hint(budgets), "path")


def _place(seed: int) -> Column:
    """Return a document's sampling key, which orders it within its leaf's final, partial epoch."""
    return md5(concat_ws(":", lit(seed), "whole_epochs", "identity"))


def _filter_to_cutoff_bucket(candidates: DataFrame, prefix_length: int) -> DataFrame:
    """Filter ``candidates`` to the ``bucket`` (sampling key prefix) that exhausts their leaf's remaining budget.

    That budget, ``room``, is reduced by the tokens in earlier buckets. ``crowded`` flags buckets worth splitting again.
    """
    leaf_window = Window.partitionBy("path")
    key_hash = xxhash64("place")
    buckets = candidates.groupBy(
        "path", "room", substring("place", 1, prefix_length).alias("bucket")
    ).agg(
        F.sum("n_tokens").alias("tokens"),
        count("*").alias("rows"),
        ((count("*") > SORTED_ROWS) & (F.min(key_hash) != F.max(key_hash))).alias(
            "crowded"
        ),
    )
    remaining_budget = col("room") - _before("tokens", leaf_window.orderBy("bucket"))
    cutoff_buckets = buckets.withColumns(
        {"room": remaining_budget, "uses": F.sum("rows").over(leaf_window)}
    ).filter("0 <= room AND room < tokens")
    candidate_keys = candidates.select(
        "path", "documents", "whole_epochs", "place", "n_tokens"
    )
    return lookup_join(
        candidate_keys, cutoff_buckets.drop("tokens", "rows"), "path", "uses"
    ).filter("startswith(place, bucket)")


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, plans: DataFrame, seed: int
) -> DataFrame:
    """Add the cutoff ``cut`` to each leaf's plan. The final epoch includes documents with a sampling key below it."""
    candidates = (
        lookup_join(doc_sizes, plans, "path", "documents")
        .filter("room IS NOT NULL")
        .withColumn("place", _place(seed))
    )
    for prefix_length in range(
        _DIGITS_PER_PASS, _SAMPLING_KEY_DIGITS + 1, _DIGITS_PER_PASS
    ):
        candidates, metrics = materialize_and_count(
            _filter_to_cutoff_bucket(candidates, prefix_length),
            crowded=count_if("crowded"),
        )
        if not metrics["crowded"]:
            break
    plan_columns = ("path", "documents", "whole_epochs")
    tokens_by_key = candidates.groupBy(*plan_columns, "bucket", "room", "place").agg(
        F.sum("n_tokens").alias("tokens")
    )
    midpoint = (
        _before("tokens", Window.partitionBy("path").orderBy("place"))
        + col("tokens") / 2
    )
    bucket_upper_bound = concat("bucket", lit("g"))
    cutoff = when(midpoint >= col("room"), col("place")).otherwise(bucket_upper_bound)
    return (
        tokens_by_key.withColumn("cut", cutoff)
        .groupBy(*plan_columns)
        .agg(F.min("cut").alias("cut"))
    )


def mix_documents(
    documents: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with the input columns, a zero-based ``epoch`` and ``n_tokens``.

    A leaf's last document is included if more than half of it fits, so budgets are met to within half a document.
    ``n_tokens`` defaults to ``word_tokens``; null or negative counts are treated as 0. The result is deterministic for
    a given seed and input, regardless of row order or partitioning.

    A null name forms its own node. Null or empty text counts as one token, and text is never truncated. Each epoch is
    ordered by a hash of ``doc_id``, or of the text if the ID is null; ties within a leaf, such as duplicate rows, are
    kept or dropped together. Empty input gives empty output. Existing ``epoch`` and ``n_tokens`` columns are replaced.
    """
    prepared = add_working_columns(
        documents,
        path=array(*(col(level.column).cast("string") for level in recipe.levels)),
        identity=coalesce(
            col("doc_id").cast("string"), md5(col("text").cast("string"))
        ),
        n_tokens=greatest(
            (word_tokens() if n_tokens is None else n_tokens).cast("long"), lit(0)
        ),
    )
    doc_sizes = settle(prepared.select("path", "identity", "n_tokens"))
    leaves = settle(
        doc_sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
        )
    )
    plans = allocate_leaf_budgets(leaves, recipe).selectExpr(
        "path",
        "documents",
        "budget DIV tokens AS whole_epochs",
        "budget % tokens AS room",
    )
    with_cutoffs = lookup_join(
        prepared,
        _with_sampling_cutoffs(doc_sizes, plans, recipe.seed),
        "path",
        "documents",
    )
    n_epochs = col("whole_epochs") + (_place(recipe.seed) < col("cut")).cast("long")
    sampled = with_cutoffs.select(
        "*",
        posexplode(array_repeat(lit(True), n_epochs.cast("int"))).alias(
            "epoch", "taken"
        ),
    )
    return restore_columns(
        sampled, documents, epoch=col("epoch"), n_tokens=col("n_tokens")
    )

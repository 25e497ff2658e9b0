"""Corpus mixing with hierarchical target weights, such as domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and a child's shortfall is redistributed to its siblings. A shortfall only moves up a level when the
whole subtree is exhausted. Each leaf then samples its documents epoch by epoch, with a different
seeded order per epoch, up to and including the document that fills its budget.

Only DataFrame operations are used, and document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_element_at,
    xxhash64,
)

from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.llm.words import WORD_PATTERN
from tremorlake.operators.joins import lookup_join
from tremorlake.sources.storage import materialize

# Each pass of the search narrows a leaf's cutoff to one of 2 ** _STEP_BITS hash ranges.
_STEP_BITS = 8


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column identifying a document's node, and the node weights.

    Weights are normalized over the siblings present in the data. Unlisted names, including null,
    get the `default` weight. A weight of zero excludes the node and its descendants.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def name(self) -> Column:
        """Return the document's node name as a string column."""
        return (col(self.node) if isinstance(self.node, str) else self.node).cast(
            "string"
        )

    def weight(self, name: Column) -> Column:
        """Return the weight of the named node, falling back to `default`."""
        literals = (
            lit(x) for key, value in self.weights.items() for x in (key, float(value))
        )
        weight_map = create_map(*literals).cast("map<string, double>")
        return coalesce(try_element_at(weight_map, name), lit(float(self.default)))


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate `parent_budget` by water-filling: each node gets `min(capacity, level * weight)`."""
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(saturation_window) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy((col("capacity") / col("weight")).desc(), desc("path"))
    )
    # Each candidate level assumes that exactly the preceding siblings are saturated. This is a
    # lower bound that is exact for one sibling, so the maximum is the true level.
    candidates_df = nodes_df.withColumn(
        "level", (col("parent_budget") - preceding_capacity) / remaining_weight
    )
    share = F.max("level").over(sibling_window) * col("weight")
    return candidates_df.withColumn("budget", least("capacity", share))


def allocate_leaf_budgets(
    leaves_df: DataFrame, levels: Sequence[MixtureLevel], tokens: float, max_epochs: int
) -> DataFrame:
    """Allocate `tokens` to leaves (`path`, `supply`) and return those with a positive `budget`."""
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    eligible_df = leaves_df.filter(least(col("supply"), *weights) > 0)
    nodes_df = None
    for depth, weight in enumerate(weights):
        children_df = (
            eligible_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
            .withColumn("capacity", col("supply") * max_epochs)
        )
        if nodes_df is None:
            children_df = children_df.withColumn("parent_budget", lit(float(tokens)))
        else:
            parents_df = nodes_df.selectExpr(
                "path AS parent", "budget AS parent_budget"
            )
            children_df = children_df.join(parents_df, "parent")
        nodes_df = _allocate_sibling_budgets(children_df)
    return nodes_df.selectExpr(
        "path", "supply", "bigint(round(budget)) AS budget"
    ).filter("budget > 0")


def _find_budget_cutoffs(candidates_df: DataFrame, bucket: Column) -> DataFrame:
    """Find the `bucket` where each leaf reaches `needed` tokens, and the tokens needed from it."""
    totals_df = candidates_df.groupBy(
        "path", "last_epoch", "needed", bucket.alias("cut")
    ).agg(F.sum("n_tokens").alias("tokens"))
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("cut")
    ) - col("tokens")
    remaining_df = totals_df.withColumn("needed", col("needed") - prior_tokens)
    return materialize(
        remaining_df.filter("needed BETWEEN 1 AND tokens").drop("tokens")
    )


def mix_corpus(
    docs_df: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Sample the mixture: one row per selected document and epoch, with `epoch` and `n_tokens`.

    The budget is `tokens` words (default: `corpus_share` times the corpus total), capped by what
    `max_epochs` allows. A leaf overshoots its budget by less than its last document. Sampling
    depends on ids, texts and `seed`, and not on row order or partitioning.

    Null and empty texts have no tokens and are dropped; long texts are never truncated. Null ids
    and node names are ordinary values. Rows with the same id and text all count and are sampled
    together. Existing `epoch` and `n_tokens` columns are overwritten; if `annotate` is false,
    neither is added and rows are returned unchanged.
    """
    wrapped_df = wrap_row(
        docs_df,
        path=array(*(level.name() for level in levels)),
        identity=xxhash64("doc_id", "text"),
        n_tokens=regexp_count("text", lit(WORD_PATTERN)).cast("bigint"),
    ).filter(col("row.text").rlike(WORD_PATTERN))
    sizes_df = materialize(wrapped_df.drop("row"))
    leaf_aggs = F.sum("n_tokens").alias("supply"), count("*").alias("documents")
    leaves_df = materialize(sizes_df.groupBy("path").agg(*leaf_aggs))
    corpus_tokens, max_leaf_docs = leaves_df.agg(
        F.sum("supply"), F.max("documents")
    ).first()
    if tokens is None:
        tokens = corpus_share * (corpus_tokens or 0)
    budgets_df = materialize(
        allocate_leaf_budgets(leaves_df, levels, tokens, max_epochs).selectExpr(
            "path",
            "int((budget - 1) div supply) AS last_epoch",
            "(budget - 1) % supply + 1 AS needed",
        )
    )

    # Only a leaf's last epoch is partial. Refining the cutoff by the leading bits of the sort key
    # means that a task sorts only a few hundred rows per leaf, regardless of leaf size.
    sort_key = xxhash64(lit(seed), "last_epoch", "identity")
    cutoffs_df, is_in_range = budgets_df, lit(True)
    for bits in (*range(_STEP_BITS, (max_leaf_docs or 0).bit_length(), _STEP_BITS), 64):
        bucket = shiftright(sort_key, 64 - bits)
        cutoffs_df = _find_budget_cutoffs(
            lookup_join(sizes_df, cutoffs_df, ["path"]).filter(is_in_range), bucket
        )
        is_in_range = bucket == col("cut")

    num_epochs = col("last_epoch") + (sort_key <= col("cut")).cast("int")
    sampled_df = lookup_join(wrapped_df, cutoffs_df, ["path"]).filter(num_epochs > 0)
    mixed_df = sampled_df.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
    return (
        unwrap_row(mixed_df, "epoch", "n_tokens") if annotate else unwrap_row(mixed_df)
    )

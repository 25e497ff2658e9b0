"""Resolve the root of each node in a parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tremorlake.operators.joins import lookup_join
from tremorlake.sources.storage import materialize, observe_metrics


def chain_ends(edges_df: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """Return each child node in a forest with its `root` and `depth` (edge count to the root).

    Uses pointer jumping: each iteration doubles the distance and is materialized to shared storage.
    """
    ancestors_df = materialize(
        edges_df.selectExpr(child_column, f"{parent_column} AS root", "1 AS depth")
    )
    while True:
        next_hop_df = ancestors_df.selectExpr(
            f"{child_column} AS root", "root AS above", "depth AS further"
        )
        joined_df = lookup_join(ancestors_df, next_hop_df, ["root"], "left")
        joined_df, observation = observe_metrics(joined_df, moved=count("above"))
        update_exprs = (
            "coalesce(above, root) AS root",
            "depth + coalesce(further, 0) AS depth",
        )
        ancestors_df = materialize(joined_df.selectExpr(child_column, *update_exprs))
        if not observation.get["moved"]:
            return ancestors_df

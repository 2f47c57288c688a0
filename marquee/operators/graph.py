"""Connected components of a bipartite graph by iterated minimum labels.

Every left node starts with its own id as label. Each round pushes the
smallest label across every edge to the right nodes and back, using two
join-and-``min`` aggregations that combine map-side, so a node with millions
of edges costs one partial row per task. Each round also jumps labels: a left
node takes the label of its label (a join of the small per-node label table
with itself), which roughly doubles how far a label travels per round, so long
chains settle in a logarithmic number of rounds. Rounds stop when no
right-node label changes. Each round's
labels are checkpointed to the shared checkpoint folder, which keeps the plan
short and lets a lost executor recompute from the last round, not from the
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_spread
from marquee.sources import scratch


class ComponentsDidNotConverge(RuntimeError):
    """The label rounds hit the safety limit before labels settled."""


def bipartite_components(edges: DataFrame, left: str, right: str, max_rounds: int = 1000) -> tuple[DataFrame, DataFrame]:
    """(left labels, right labels): each node with the smallest left id it reaches."""
    scratch.shared_root(edges.sparkSession)
    e = edges.select(left, right).distinct().checkpoint()
    right_label = e.groupBy(right).agg(F.min(left).alias("label")).checkpoint()
    for _ in range(max_rounds):
        left_label = _jump(e.join(right_label, right).groupBy(left).agg(F.min("label").alias("label")), left)
        new_right = e.join(left_label, left).groupBy(right).agg(F.min("label").alias("label")).checkpoint()
        changed = (
            new_right.alias("n")
            .join(right_label.alias("o"), right)
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        right_label = new_right
        if changed == 0:
            left_label = e.join(right_label, right).groupBy(left).agg(F.min("label").alias("label"))
            return left_label, right_label
    raise ComponentsDidNotConverge(f"labels still changing after {max_rounds} rounds")


def _jump(labels: DataFrame, node: str) -> DataFrame:
    """Replace each node's label by the smaller of it and its label's label."""
    via = labels.select(F.col(node).alias("label"), F.col("label").alias("_next"))
    hop = join_spread(labels, via, "label", "left")  # most nodes may share one label
    return hop.select(node, F.least("label", F.coalesce("_next", "label")).alias("label"))


def component_sizes(left_label: DataFrame, right_label: DataFrame, left: str, right: str) -> DataFrame:
    """Each left node with its component label and the component's node counts."""
    lefts = left_label.groupBy("label").agg(F.count(F.lit(1)).alias("n_left"))
    rights = right_label.groupBy("label").agg(F.count(F.lit(1)).alias("n_right"))
    sizes = lefts.join(rights, "label", "left")
    return join_spread(left_label, sizes, "label").select(
        left, F.col("label").alias("component"), "n_left", F.coalesce("n_right", F.lit(0)).alias("n_right")
    )

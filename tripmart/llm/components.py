"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import stored


def _nearest(edges: DataFrame, at_most_own: bool) -> DataFrame:
    """Edges (a, b) with the least node next to a, or a itself if it is less and ``at_most_own``."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("node", "least")) if at_most_own else least
    return edges.join(least, F.col("a") == F.col("node")).select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b): the component is its least node.

    Alternates two steps until nothing changes: each node links its larger neighbours to the least
    one it knows, then each node links its smaller neighbours, and itself, to the least of them. This ends after a number of
    rounds that grows with the logarithm of the nodes, even for long chains. Links to oneself are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = seen
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _nearest(both, at_most_own=True).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        inward = _nearest(outward, at_most_own=False)
        edges = stored(
            inward.select("a", F.col("least").alias("b"))
            .unionByName(inward.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a <> b")
            .distinct(),
            "edges",
        )

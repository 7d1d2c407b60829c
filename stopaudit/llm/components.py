"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.session import shared_dir

#: One random 63-bit number a round orders the nodes anew, so that no numbering of nodes is slow for long.
ROUND_KEYS = (0x2545F4914F6CDD1D, 0x1B873593CC9E2D51, 0x5851F42D4C957F2D, 0x369DEA0F31A53F85)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: bigint) to a root that is the same for its whole component.

    Returns (node, root), one row per node. Self links and repeated links are fine; no links give an
    empty table. In each round every node joins its first neighbour in that round's order, the links move
    to the joined nodes, and links that became loops go. At least every second end of a link vanishes, so
    the table shrinks fast. Tables of a round are checkpointed in the shared folder; a node with very many
    links is pre-aggregated for the minimum and split by Spark in the joins.
    """
    shared_dir(links.sparkSession)
    edges = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    steps = []
    while not edges.isEmpty():
        key = F.lit(ROUND_KEYS[len(steps) % len(ROUND_KEYS)])
        ends = edges.union(edges.select("b", "a"))
        first = F.least(F.min(F.col("b").bitwiseXOR(key)), F.col("a").bitwiseXOR(key))
        step = ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.col("first").bitwiseXOR(key).alias("root")).checkpoint()
        to_a, to_b = (step.select(F.col("node").alias(x), F.col("root").alias(f"new_{x}")) for x in "ab")
        moved = edges.join(to_a, "a").join(to_b, "b").filter("new_a <> new_b")
        edges = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct().checkpoint()
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots

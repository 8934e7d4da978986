"""Connected components of links between integer ids, by alternating star contraction.

Each pass points every node at its lowest neighbour, first from the larger neighbours and then from
the smaller ones, until all links of a component lead to its lowest id. Passes reduce each node's
links with map-side combining, deal the links of frequent nodes over several tasks and checkpoint their
result, so no component is ever gathered in one place and a lost executor costs one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import split_join


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the lowest id among the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return (split_join(both, low, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it move to the lowest of them."""
    low = _lowest(links)
    return (split_join(links, low, "a").select(F.explode(F.array("a", "b")).alias("n"), "low")
            .filter(F.col("n") != F.col("low")).select(F.col("n").alias("a"), F.col("low").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its lowest id) of every id in the first two columns of `links`.

    Rows with a null end and links of an id to itself are passed over; ids without links to others
    have no row. An empty table gives an empty table.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    state = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), a.isNotNull().alias("x"), b.isNotNull().alias("y"))
             .filter("x and y and a != b").select("a", "b").distinct().checkpoint())
    before = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, state = now, _small_star(_large_star(state).checkpoint()).checkpoint()
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

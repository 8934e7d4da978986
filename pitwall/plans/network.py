"""Team-mate communities: connected components of drivers linked by a shared team and season.

Drivers and (constructor, season) groups form a bipartite graph. Labels
start as each driver's id and spread by minimum: a group takes the lowest
label of its drivers, a driver the lowest label of its groups, and each
label then jumps to its own label's label. Every round is two grouped
aggregations and a join, with map-side combining, so a team with very many
drivers is reduced in every task; labels are checkpointed each round so
lineage stays short. Rounds stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def teammate_links(results: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct (driver, constructor, season) rows of results of known races."""
    return (results.select("race_id", "driver_id", "constructor_id")
            .join(races.select("race_id", "race_year"), "race_id")
            .select("driver_id", "constructor_id", "race_year").distinct())


def connected_drivers(links: DataFrame) -> DataFrame:
    """driver_id, component (smallest driver id in it) and size, for every driver.

    A row without constructor or season links nobody; a driver with no other rows is a community of one.
    """
    links = links.checkpoint(eager=True)
    labels = links.select("driver_id").distinct().withColumn("label", F.col("driver_id")).checkpoint(eager=True)
    group = ["constructor_id", "race_year"]
    while True:
        group_label = links.join(labels, "driver_id").groupBy(*group).agg(F.min("label").alias("g"))
        spread = links.join(group_label, group, "left").groupBy("driver_id").agg(F.coalesce(F.min("g"), F.first("driver_id")).alias("label"))
        hop = spread.select(F.col("driver_id").alias("label"), F.col("label").alias("hop"))
        jumped = (spread.join(hop, "label", "left")
                  .select("driver_id", F.least("label", F.coalesce("hop", "label")).alias("label")))
        new_labels = jumped.checkpoint(eager=True)
        changed = (new_labels.alias("n").join(labels.alias("o"), "driver_id")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("driver_id", F.col("label").alias("component"), "size")

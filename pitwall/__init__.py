"""pitwall: a motor-racing results lakehouse on Apache Spark.

Loads dated deliveries of race feeds into typed tables, keeps them current
with keyed upserts, row-level updates and deletes and optional versioned
snapshots, and computes race results, season standings, dominance rankings
and race analytics, all with Spark's DataFrame and SQL APIs.
"""

__version__ = "0.1.0"

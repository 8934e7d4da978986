"""Joins in which a few keys hold a large share of the rows.

A shuffled join sends all rows of a key to one task, which more machines don't shorten. Here the frequent
keys are found first, with a sketch of bounded size. Their rows are dealt over several tasks, and the matching
rows of the other side are repeated for these keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent keys that are looked for, and keys that the sketch tracks to find them.
MOST_KEYS, TRACKED = 500, 10_000
_HOT, _SHARES, _SHARE = "_hot_key", "_hot_shares", "_hot_share"


def frequent_keys(rows: DataFrame, key: Column, parts: int) -> dict[int, int]:
    """Keys (as 64-bit hashes) that hold more than twice an even share of the rows, dealt over `parts` tasks.

    Each comes with the number of shares that its rows fill. There are fewer than MOST_KEYS of them.
    """
    found = rows.select(key.alias("k")).agg(F.expr(f"approx_top_k(k, {MOST_KEYS}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("n")).first()
    return {item["item"]: min(parts, -(-item["count"] * parts // found.n)) for item in found.top or [] if item["count"] * parts > 2 * found.n}


def split_join(rows: DataFrame, others: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """`rows.join(others, on, how)` for any number of rows per key in `rows`, and few per key in `others`.

    `how` is inner, left, left_semi or left_anti. `rows` is read twice, so it should be stored or cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"rows can't be dealt over several tasks in a join of type {how}")
    on = [on] if isinstance(on, str) else list(on)
    spark = rows.sparkSession
    key = F.xxhash64(*on)
    hot = frequent_keys(rows, key, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if not hot:
        return rows.join(others, on, how)
    shares = F.broadcast(spark.createDataFrame(list(hot.items()), f"{_HOT} long, {_SHARES} long"))
    # The share depends on the row alone, so a task that runs again deals its rows as before.
    dealt = (rows.withColumn(_HOT, key).join(shares, _HOT, "left")
             .withColumn(_SHARE, F.coalesce(F.pmod(F.xxhash64(F.lit(1), *rows.columns), _SHARES), F.lit(0))))
    repeated = (others.withColumn(_HOT, key).join(shares, _HOT, "left")
                .withColumn(_SHARE, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_SHARES) - 1, F.lit(0))))))
    return dealt.drop(_HOT, _SHARES).join(repeated.drop(_HOT, _SHARES), [*on, _SHARE], how).drop(_SHARE)

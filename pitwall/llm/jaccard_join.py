"""Similarity join of documents by the Jaccard index of their word n-grams, exact at any threshold.

Two sets whose Jaccard index reaches the threshold lack few of each other's items. So, with all items
in one order, they share an item among the first few of both. The order takes rare items first, so
that a passage common to many documents brings together only documents that hold little else.
Documents that meet, directly or through others, form a neighbourhood; neighbourhoods are cut into
tiles of bounded size by size band, and each tile compares its documents by hashed bitmaps, whose
differing bits bound the overlap from above, before it counts common items. Every similar pair is
found and counted in one tile. Tiles return each document's count, but only those links that join groups
not yet joined.

Nothing is sampled or capped. Equal sets are compared once, through the document with the lowest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.words import gram_hashes, mix, word_blocks

#: Ratio of the largest to the smallest set of a size band.
BAND_RATIO = 1.5
#: Documents of one band and block in a tile, and items in their sets; a tile holds two blocks at most.
BLOCK_ROWS, BLOCK_ITEMS = 1000, 1_000_000
#: 64-bit words in a document's bitmap.
BITMAP_WORDS = 16


#: Items counted for each item that a set shows to others; more items leave rarer ones to show.
SPREAD = 2.5


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of k words; of all its words together when there are fewer."""
    for block in word_blocks(texts, lower=True):
        grams, at = block.grams(k)
        cuts = np.searchsorted(at, block.first)
        for i, n in enumerate(block.counts()):
            if n >= k:
                yield np.unique(grams[cuts[i] : cuts[i + 1]])
            else:
                yield gram_hashes(block.hashes[block.first[i] : block.first[i + 1]], n) if n else np.zeros(0, np.uint64)


def early_limit(percent: int) -> int:
    """Items whose upper 32 bits lie below this come first in the order; counting them is mostly enough."""
    return int(min(1.0, SPREAD * (101 - percent) / 100) * (1 << 32))


def n_early(items: np.ndarray, percent: int) -> int:
    return int(np.searchsorted(items >> np.uint64(32), early_limit(percent)))


def counted_items(items: np.ndarray, percent: int) -> np.ndarray:
    """The early items of a sorted set; all of them if the early ones are fewer than the set has to show."""
    early = n_early(items, percent)
    return items[:early] if early > (100 - percent) * len(items) // 100 else items


def set_hash(items: np.ndarray) -> int | None:
    return int(mix(items).sum(dtype=np.uint64).view(np.int64)) if len(items) else None


def _profiles(batches, k: int, percent: int):
    for batch in batches:
        sets = [(len(s), n_early(s, percent), set_hash(s)) for s in shingle_sets(batch.column("text"), k)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([row[i] for row in sets], pa.int64()) for i in range(3))],
            ["doc_id", "n_shingles", "n_early", "set_hash"])


def _items(batches, k: int, percent: int):
    for batch in batches:
        items, owners, held = [], [], 0
        for found in shingle_sets(batch.column("text"), k):
            if len(found):
                items.append(counted_items(found, percent))
                owners.append(np.full(len(items[-1]), set_hash(found), np.int64))
                held += len(items[-1])
            if held > 200_000:
                yield _item_rows(items, owners)
                items, owners, held = [], [], 0
        if items:
            yield _item_rows(items, owners)


def _item_rows(items, owners):
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(items).view(np.int64)), pa.array(np.concatenate(owners))], ["item", "set_hash"])


def _sets(batches, k: int):
    for batch in batches:
        items = [s.tobytes() for s in shingle_sets(batch.column("text"), k)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(items, pa.binary())], ["doc_id", "items"])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set: each item flips one bit, so two rows differ in no more bits than their sets in items."""
    bits = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, items in zip(bits, sets):
        row[:] = np.bincount((items >> np.uint64(20)).astype(np.int64) % len(row), minlength=len(row)) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def tile_links(ids: np.ndarray, sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """Links that join the documents of a tile as all their similar pairs would, and how many documents each is similar to.

    Each set stands for as many documents as it has `copies`. `sides` tells the two blocks of a tile apart (1 and 2):
    pairs within one of them belong to that block's own tile, where all sides are 0.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, copies, sides, sets = ids[order], copies[order], sides[order], [sets[i] for i in order]
    sizes, bits = np.array([len(s) for s in sets]), bitmaps(sets)
    known = np.unique(np.concatenate(sets))
    sets = [np.searchsorted(known, s).astype(np.uint32) for s in sets]
    held, counts = np.zeros(len(known), bool), np.zeros(len(sets), np.int64)
    group, links = np.arange(len(sets)), []
    for i, items in enumerate(sets):
        end = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
        if end <= i + 1:
            continue
        differ = np.bitwise_count(bits[i + 1 : end] ^ bits[i]).sum(1, dtype=np.int64)
        total = sizes[i + 1 : end] + sizes[i]
        overlap = (total - differ) // 2
        apart = (sides[i + 1 : end] != sides[i]) | (sides[i] == 0)
        near = np.flatnonzero((100 * overlap >= percent * (total - overlap)) & apart) + i + 1
        held[items] = True
        both = np.array([np.count_nonzero(held[sets[j]]) for j in near], np.int64)
        held[items] = False
        similar = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
        counts[i] += copies[similar].sum()
        counts[similar] += copies[i]
        for j in similar[group[similar] != group[i]]:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links, {int(ids[i]): int(counts[i]) for i in np.flatnonzero(counts)}


def _link_tile(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Rows of a, b and no n for links, and of a and n for counts."""
    rows = rows.drop_duplicates("doc_id")
    links, counts = tile_links(rows["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["items"]],
                               rows["copies"].to_numpy(), rows["side"].to_numpy(), percent)
    found = [(a, b, None) for a, b in links] + [(a, None, n) for a, n in counts.items()]
    return pd.DataFrame(found, columns=["a", "b", "n"]).astype("Int64")


def _tiled(members: DataFrame) -> DataFrame:
    """Give each member the tiles it takes part in.

    A neighbourhood of up to BLOCK_ROWS documents and BLOCK_ITEMS items is one tile. A larger one is dealt
    into blocks by size band and hash; a tile is a pair of blocks of the same or of adjacent bands, the only
    ones whose sizes can match.
    """
    sized = members.withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(float(np.log(BAND_RATIO)))))
    filled = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_ITEMS)
    counts = sized.groupBy("hood", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("items"), F.ceil(filled).alias("blocks"))
    blocks = counts.groupBy("hood").agg(((F.sum("n") <= BLOCK_ROWS) & (F.sum("items") <= BLOCK_ITEMS)).alias("small"),
                                        F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    at = F.pmod(F.xxhash64("doc_id"), F.col("blocks")[F.col("band")])
    name = lambda band, block: F.struct(band.alias("band"), block.cast("long").alias("block"))
    own = name(F.col("band"), at)
    numbers = lambda band: F.when(F.col("blocks")[band].isNotNull(), F.sequence(F.lit(0).cast("long"), F.col("blocks")[band] - 1)).otherwise(F.array().cast("array<bigint>"))
    partners = F.flatten(F.transform(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1),
                                     lambda band: F.transform(numbers(band), lambda block: name(band, block))))
    tiles = F.transform(partners, lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    whole = F.array(F.struct(name(F.lit(-1).cast("long"), F.lit(0)).alias("low"), name(F.lit(-1).cast("long"), F.lit(0)).alias("high")))
    dealt = sized.join(blocks, "hood").select(
        "hood", "doc_id", "copies", own.alias("own"), F.explode(F.when(F.col("small"), whole).otherwise(tiles)).alias("tile"))
    side = F.when(F.col("tile.low") == F.col("tile.high"), 0).when(F.col("own") == F.col("tile.low"), 1).otherwise(2)
    return dealt.select("hood", "doc_id", "copies", "tile", side.alias("side"))


def _meetings(items: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of first_id that lead from each set to all sets that may be similar to it.

    A set shows its first items, one more than a similar set may lack. Items found once come first
    and meet nobody, so only their number matters.
    """
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    late = F.shiftrightunsigned("item", 32) >= early_limit(percent)
    part = Window.partitionBy("set_hash", "late")
    held = items.join(shared, "item").distinct().withColumn("late", late).select(
        "set_hash", "item", "late", F.row_number().over(part.orderBy("n", "item")).alias("at"), F.count(F.lit(1)).over(part).alias("held"))
    before = F.when(F.col("late"), F.col("n_shingles")).otherwise(F.col("n_early")) - F.col("held")
    shown = (held.join(sets, "set_hash").filter(before + F.col("at") <= F.floor((100 - percent) * F.col("n_shingles") / 100) + 1)
             .select("item", "first_id").checkpoint())
    lowest = shown.groupBy("item").agg(F.min("first_id").alias("low"))
    return shown.join(lowest, "item").filter("first_id != low").select("first_id", "low")


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row of `docs` (doc_id, text).

    A document's set holds its distinct runs of k words (A-Z folded to lower case), or all its words as
    one run when it has fewer than k. Documents link when their sets' Jaccard index is at least
    `percent` / 100; component_id is the lowest doc_id that links lead to, and n_links the number of other
    documents that a document links with itself. Null and wordless texts have an empty set and link with
    nothing. Rows that share a doc_id are one document for links. A row without doc_id gets no component
    and no n_links. Other columns are ignored.
    """
    if percent * BAND_RATIO < 100 or percent > 100:
        raise ValueError("percent must lie between 100 / BAND_RATIO and 100, so that sizes match in adjacent bands only")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = docs.mapInArrow(partial(_profiles, k=k, percent=percent),
                               "doc_id long, n_shingles long, n_early long, set_hash long").checkpoint()
    known = docs.filter("doc_id is not null")
    equal = (profiles.filter("set_hash is not null and doc_id is not null").groupBy("set_hash", "n_shingles", "n_early")
             .agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("copies")))
    firsts = profiles.join(equal, ["set_hash", "n_shingles", "n_early"]).select("doc_id", "first_id")

    items = known.mapInArrow(partial(_items, k=k, percent=percent), "item long, set_hash long")
    hoods = connected_components(_meetings(items, equal, percent)).select(F.col("node").alias("doc_id"), F.col("component").alias("hood")).checkpoint()

    shown = equal.groupBy(F.col("first_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"), F.max_by("copies", "n_shingles").alias("copies"))
    members = hoods.join(shown, "doc_id")
    sets = known.join(hoods.select("doc_id"), "doc_id", "left_semi").mapInArrow(partial(_sets, k=k), "doc_id long, items binary")
    found = (_tiled(members).join(sets, "doc_id").groupBy("hood", "tile")
             .applyInPandas(lambda rows: _link_tile(rows, percent), "a long, b long, n long").checkpoint())
    same = firsts.filter("doc_id != first_id")
    components = connected_components(found.filter("b is not null").select("a", "b").union(same))
    near = found.filter("n is not null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("near"))
    linked = (equal.join(near, "first_id", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("near", F.lit(0)))
              .filter("n_links > 0").select("set_hash", "n_shingles", "n_early", "n_links"))
    return (profiles.join(linked, ["set_hash", "n_shingles", "n_early"], "left").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")))

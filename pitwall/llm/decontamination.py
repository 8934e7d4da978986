"""Documents that hold benchmark passages, whole or with their parts reordered, by greedy string tiling.

Documents and benchmark items are joined on shared runs of words (seeds). For each pair with enough
seeds, the longest common runs are marked one after another, found by Karp-Rabin hashes, with no word
marked twice, until no run of the least length is left. The share of the item's words that are marked
is its coverage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import gram_hashes, word_blocks


def _seeds(batches, k: int, name: str):
    for batch in batches:
        ids = batch.column(name).to_numpy(zero_copy_only=False)
        for block in word_blocks(batch.column("text"), lower=True):
            grams, at = block.grams(k)
            of = block.documents(at)
            columns = [pa.array(grams.view(np.int64)), pa.array(ids[block.row + of])]
            names = ["seed", name]
            if name == "item_id":
                columns += [pa.array(at - block.first[of]), pa.array(block.counts()[of])]
                names += ["at", "n_words"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _free(marked: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of `length` words is free of marks."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[length:] == sums[:-length]


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles of two sequences of word hashes: (place in item, place in text, words), longest first."""
    if len(item) < least or len(text) < least:
        return []
    # Only words inside shared runs can be tiled, so all other words of the text are cut out.
    shared = np.flatnonzero(np.isin(gram_hashes(text, least), gram_hashes(item, least)))
    inside = np.unique((shared[:, None] + np.arange(least)).ravel())
    if not len(inside):
        return []
    breaks = np.flatnonzero(np.diff(inside) > 1) + 1
    places = np.insert(inside, breaks, -1)
    words = np.where(places >= 0, text[places], 0)
    item_marks, text_marks, found = np.zeros(len(item), bool), places < 0, []
    longest = min(len(item), int(np.diff(np.flatnonzero(np.r_[True, text_marks, True])).max()) - 1)
    for length in range(longest, least - 1, -1):
        item_runs, text_runs = gram_hashes(item, length), gram_hashes(words, length)
        free = np.flatnonzero(_free(text_marks, length) & np.isin(text_runs, item_runs[_free(item_marks, length)]))
        for b in free:
            if text_marks[b : b + length].any():
                continue
            for a in np.flatnonzero(item_runs == text_runs[b]):
                if not item_marks[a : a + length].any():
                    item_marks[a : a + length] = text_marks[b : b + length] = True
                    found.append((int(a), int(places[b]), length))
                    break
    return found


def _coverage(batches, least: int):
    for batch in batches:
        hashes = []
        for name in ("text", "item_text"):
            hashes.append([b.hashes[b.first[i] : b.first[i + 1]] for b in word_blocks(batch.column(name), lower=True) for i in range(len(b))])
        found = [tiles(item, text, least) for text, item in zip(*hashes)]
        share = [sum(n for *_, n in x) / max(1, len(item)) for x, item in zip(found, hashes[1])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(share, pa.float64()), pa.array([len(x) for x in found], pa.int32())],
            ["doc_id", "item_id", "coverage", "n_tiles"])


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5) -> DataFrame:
    """doc_id, item_id, coverage and n_tiles where a document covers at least that share of an item.

    `docs` has doc_id and text, `benchmark` item_id and text. Words are separated by ASCII white space,
    with A-Z folded to lower case; a tile has at least `least` words, so an item with fewer words than
    that is never found. Null texts and rows without an id match nothing, and repeated rows count once:
    texts that share an id give that id's highest coverage. Spark broadcasts the benchmark's seeds only
    if they are small enough for its own threshold, and shuffles both sides otherwise.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null and text is not null")
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .filter("item_id is not null and text is not null"))
    item_seeds = items.mapInArrow(partial(_seeds, k=least, name="item_id"), "seed long, item_id long, at long, n_words long")
    seeds = docs.mapInArrow(partial(_seeds, k=least, name="doc_id"), "seed long, doc_id long")
    pairs = (seeds.join(item_seeds, "seed").groupBy("doc_id", "item_id", "at").agg(F.max("n_words").alias("n_words"))
             .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"), F.min("n_words").alias("n_words"))
             .filter(F.col("shared") * least >= F.col("n_words") * coverage).select("doc_id", "item_id"))
    texts = docs.join(pairs, "doc_id").join(items.withColumnRenamed("text", "item_text"), "item_id")
    return (texts.select("doc_id", "item_id", "text", "item_text")
            .mapInArrow(partial(_coverage, least=least), "doc_id long, item_id long, coverage double, n_tiles int")
            .filter(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("n_tiles").alias("n_tiles")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """The rows of `docs` whose doc_id covers no benchmark item; rows without doc_id stay."""
    leaks = leaked_items(docs, benchmark, coverage).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)

"""Removal of passages that repeat across documents, found with repeated-phrase automata.

Every run of `window` words holds at least one of its document's sampled phrases: the short runs of
words whose hash is the least within a window. Phrases found in more than one document are confirmed
by a grouped count, and their places are joined to the documents that hold them. An Aho-Corasick
automaton for each block of documents marks the windows around these places. Such windows are compared
exactly across documents, and words that an earlier document's window covers are removed.

All shuffled rows are a few integers, and counts are combined before the shuffle, so a passage that a
third of all documents share costs no more per row than any other.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import WordBlock, gram_hashes, word_blocks

#: Words in a sampled phrase.
PHRASE = 4


def _sliding(values: np.ndarray, width: int, of) -> np.ndarray:
    """of (np.minimum or np.maximum) over every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def sampled_phrases(block: WordBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of each phrase that is the least of some window of its document."""
    width = window - PHRASE + 1
    grams, at = block.grams(PHRASE)
    if len(grams) < width:
        return grams[:0], at[:0]
    least = _sliding(grams, width, np.minimum)
    least[at[width - 1 :] - at[: len(least)] != width - 1] = 0
    documents = block.documents(at)
    least[documents[width - 1 :] != documents[: len(least)]] = 0
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = (_sliding(around, width, np.maximum) == grams) & (grams > 0)
    return grams[chosen], at[chosen]


def _phrases(batches, window: int):
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in word_blocks(batch.column("text")):
            grams, at = sampled_phrases(block, window)
            of = block.documents(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array((grams >> np.uint64(16)).view(np.int64)), pa.array(ids[block.row + of]), pa.array((at - block.first[of]).astype(np.int32))],
                ["phrase", "doc_id", "at"])


def _near(block: WordBlock, places: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of `window` words, whether its least phrase is a confirmed one, as one automaton finds them.

    The second array tells where an earlier document has that phrase. Negative places (-1 for 0) are those of
    phrases that no earlier document has.
    """
    words = (block.hashes & np.uint64(0xFFFFFFFF)).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    earlier = []
    for i, at in enumerate(places):
        starts = np.where(at < 0, -1 - at, at) + block.first[i]
        fits = starts + PHRASE <= block.first[i + 1]  # others are listed for another text under the same id
        earlier.append(starts[fits & (at >= 0)])
        for start in starts[fits].tolist():
            automaton.add_word(tuple(words[start : start + PHRASE]))
    if not len(automaton):
        return (np.zeros(max(0, len(words) - window + 1), bool),) * 2
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(tuple(words))), np.int64)
    phrases = gram_hashes(block.hashes, PHRASE)
    width = window - PHRASE + 1
    least = _sliding(phrases, width, np.minimum)

    def chosen(at: np.ndarray) -> np.ndarray:
        only = np.full(len(phrases), ~np.uint64(0))
        only[at] = phrases[at]
        return _sliding(only, width, np.minimum) == least

    return chosen(ends - PHRASE + 1), chosen(np.concatenate(earlier))


def _windows(batches, window: int):
    for batch in batches:
        ids, lists = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("places")
        for block in word_blocks(batch.column("text")):
            places = [np.array(x.as_py(), np.int64) for x in lists.slice(block.row, len(block))]
            grams, at = block.grams(window)
            if not len(at):
                continue
            near, later = _near(block, places, window)
            keep = near[at]
            grams, at = grams[keep], at[keep]
            of = block.documents(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(ids[block.row + of]), pa.array((at - block.first[of]).astype(np.int32)), pa.array(later[at])],
                ["passage", "doc_id", "at", "later"])


def _kept(batches, window: int):
    for batch in batches:
        rows = {"n_words": [], "n_removed": [], "kept": []}
        for text, starts, copy in zip(batch.column("text"), batch.column("repeats"), batch.column("copy")):
            words = (text.as_py() or "").encode().split()
            starts = list(range(len(words) - window + 1)) if copy.as_py() else starts.as_py()
            removed = np.zeros(len(words) + 1, np.int64)
            if starts:
                starts = np.array(starts)
                starts = starts[starts + window <= len(words)]
                np.add.at(removed, starts, 1)
                np.add.at(removed, starts + window, -1)
            gone = np.cumsum(removed)[:-1] > 0
            rows["n_words"].append(len(words))
            rows["n_removed"].append(int(gone.sum()))
            rows["kept"].append(b" ".join(w for w, g in zip(words, gone) if not g) if starts is not None else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rows["n_words"], pa.int64()), pa.array(rows["n_removed"], pa.int64()), pa.array(rows["kept"], pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and text (kept words joined by one space) of every row of `docs`.

    A word is removed when it lies in a run of `window` words that also starts in a document with a
    lower doc_id (bigint); runs are judged on the input. Words are separated by ASCII white space and compared
    unchanged. A null text has no words. Rows that share a doc_id don't count as each other's repeats;
    a row without doc_id is returned whole and matches nothing. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    usable = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    known = docs.filter(usable)
    copies = _copies(known)
    texts = known.join(copies, "doc_id", "left_anti")
    phrases = texts.mapInArrow(partial(_phrases, window=window), "phrase long, doc_id long, at int")
    confirmed = (phrases.groupBy("phrase").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                 .filter("first_id < last_id").drop("last_id"))
    place = F.when(F.col("first_id") < F.col("doc_id"), F.col("at")).otherwise(-1 - F.col("at"))
    places = phrases.join(confirmed, "phrase").groupBy("doc_id").agg(F.collect_set(place).alias("places"))
    windows = (texts.join(places, "doc_id")
               .mapInArrow(partial(_windows, window=window), "passage long, doc_id long, at int, later boolean"))
    firsts = windows.groupBy("passage").agg(F.min("doc_id").alias("first_id"))
    repeats = (windows.filter("later").join(firsts, "passage").filter("doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_set("at").alias("repeats")))
    found = repeats.withColumn("copy", F.lit(False)).unionByName(copies.withColumns({"repeats": F.lit(None).cast("array<int>"), "copy": F.lit(True)}))
    # All joins take `known` by doc_id, so that its texts are shuffled once.
    return (known.join(found, "doc_id", "left")
            .unionByName(docs.filter(~usable).withColumns({"repeats": F.lit(None).cast("array<int>"), "copy": F.lit(False)}))
            .mapInArrow(partial(_kept, window=window), "doc_id long, n_words long, n_removed long, text string"))


def _copies(docs: DataFrame) -> DataFrame:
    """doc_id of documents whose whole text stands under a lower doc_id: all their windows repeat, so none needs a search."""
    digests = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return (digests.join(firsts, "digest").groupBy("doc_id").agg(F.every(F.col("first_id") < F.col("doc_id")).alias("copy"))
            .filter("copy").select("doc_id"))

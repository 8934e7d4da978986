"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

Each bit of a fingerprint is the majority of that bit over the hashes of a text's word runs, so texts that
differ little have fingerprints that differ in few bits. Fingerprints are filed under each of their two
halves. Two that differ in up to two bits have a half in which they differ in one bit at most: each
fingerprint looks up all values of its upper half with up to one bit changed, and its own lower half, and the
matches are compared in full.

Where many fingerprints share a half, comparing them all would grow with the square of their number. These are
looked up by whole values instead: two fingerprints differ in up to two bits exactly if changing up to one bit
of each can make them equal. Such values are grouped, so no pairs arise.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import text_slices
from pitwall.llm.components import connected_components
from pitwall.operators.joins import split_join
from pitwall.operators.partitions import stage

#: Fingerprints link when they differ in up to this many bits.
RADIUS = 2
#: Fingerprints under one value of a half that are still compared one by one.
CROWD = 200
SEED = 42
_CHUNK = 1 << 15


def fingerprint(text: bytes, k: int = 3) -> int:
    """The fingerprint of a UTF-8 text: the majority of each bit over the 64-bit hashes of its runs of k words, repeats included.

    A-Z count as a-z. Fewer than k words form one run; without a word the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(k, len(words))
    counts, runs = np.zeros(64, np.int64), len(words) - k + 1
    for start in range(0, runs, _CHUNK):
        part = words[start : min(start + _CHUNK, runs) + k - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(part[i:] for i in range(k)))], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs, bitorder="little").tobytes(), "little")


def _fingerprints(batches, k: int):
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = np.array([fingerprint(x.as_py() or b"", k) for x in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _flipped(value: Column, bits: int) -> Column:
    """The value and all that differ from it in one of its lowest `bits` bits."""
    return F.concat(F.array(value), F.transform(F.array(*(F.lit(1 << i if i < 63 else -1 << 63) for i in range(bits))), lambda bit: value.bitwiseXOR(bit)))


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links a, b between the distinct 64-bit values `bits` that join them as all pairs with up to RADIUS differing bits would."""
    upper, lower = F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND((1 << 32) - 1)
    entries = prints.select("bits", F.posexplode(F.array(upper, lower)).alias("half", "value"))
    crowds, _ = stage(prints.sparkSession, entries.groupBy("half", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD)
                      .select("half", "value"), "crowds")
    entries = entries.join(crowds, ["half", "value"], "left_anti")

    # Two fingerprints meet in a crowd when either looks it up, so its members need no other lookups in that half.
    near_values = F.when(F.col("half") == 0, _flipped(F.col("value"), 32)).otherwise(F.array("value"))
    lookups = entries.select("bits", "half", F.explode(near_values).alias("value"))
    near = (lookups.join(entries.withColumnRenamed("bits", "other"), ["half", "value"])
            .filter((F.col("bits") > F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= RADIUS))
            .select(F.col("bits").alias("a"), F.col("other").alias("b")))

    around = crowds.select("half", F.explode(near_values).alias("value")).distinct()
    halves = prints.select("bits", F.posexplode(F.array(upper, lower)).alias("half", "value"))
    crowded = halves.join(around, ["half", "value"], "left_semi").select("bits").distinct()
    # A value lies next to no more than 64 others.
    meetings = (crowded.select("bits", F.explode(_flipped(F.col("bits"), 64)).alias("value"))
                .groupBy("value").agg(F.min("bits").alias("b"), F.collect_set("bits").alias("all")).filter(F.size("all") > 1))
    return near.union(meetings.select(F.explode("all").alias("a"), "b").filter("a != b"))


def similar_fingerprints(docs: DataFrame, k: int = 3) -> DataFrame:
    """doc_id, bits and component_id of every row of `docs` (doc_id, text).

    `bits` is the fingerprint as a signed 64-bit integer. component_id is the lowest doc_id that can be reached by
    links between fingerprints with up to RADIUS differing bits. Null and wordless texts have the fingerprint zero
    and link like any other. Repeated rows are kept. A row without doc_id has no component_id and links nothing.
    Other columns are ignored, and an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    known = docs.mapInArrow(partial(_fingerprints, k=k), "doc_id long, bits long").checkpoint()
    prints = known.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(close_fingerprints(prints.select("bits")))
    lowest = (prints.join(components, prints.bits == components.node, "left").withColumn("group", F.coalesce("component", "bits"))
              .select("bits", "first_id", "group"))
    groups = lowest.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = lowest.join(groups, "group").select("bits", "component_id")
    return split_join(known, labels, "bits", "left").select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))

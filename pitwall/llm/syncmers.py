"""Document fingerprints from closed syncmers.

A run of K characters is an anchor when the least hash among its inner runs of S characters stands at
its first or last place. Whether a run is chosen depends on its own characters alone, so texts that
share a passage share all anchors inside it, whatever surrounds it. A document's fingerprint holds its
anchors with their places: all of them for a short text, and for a longer one all whose hashes lie below a
fixed bound, so that it grows with the text and a passage leaves its traces in a text of any length. Texts
are compared by the anchors that they share in the same order.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pitwall.llm.words import mix

#: Characters in an anchor, and in the inner runs that choose it.
K, S = 12, 4
#: A fingerprint holds all anchors with hashes of up to BOUND (an eighth of them), and the LEAST lowest in any case.
BOUND = (1 << 29) - 1
LEAST = 256
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's closed syncmers; a text shorter than K is one anchor, an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < K:
        whole = np.zeros(1, np.uint64)
        for code in codes:
            whole = mix(whole * _FACTORS[0] + code + np.uint64(1))
        return np.zeros(min(1, len(codes)), np.int64), whole[: len(codes)]
    n = len(codes) - S + 1
    inner = codes[:n] * _FACTORS[0]
    for j in range(1, S):
        inner += codes[j : j + n] * _FACTORS[j]
    inner = mix(inner)
    width, least = K - S + 1, inner
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[width - 1 :]))
    return at, mix(inner[at] * _FACTORS[1] + inner[at + S] * _FACTORS[2] + inner[at + 2 * S])


def sketch(text: str) -> np.ndarray:
    """A fingerprint's values: the hash up to which it holds all anchors, then their hashes in text order, then their places."""
    at, found = anchors(text)
    if not len(at):
        return np.zeros(0, np.uint32)
    hashes, top = (found >> np.uint64(32)).astype(np.uint32), (1 << 32) - 1
    if len(hashes) > LEAST:
        top = max(BOUND, int(np.partition(hashes, LEAST - 1)[LEAST - 1]))
    kept = hashes <= top
    return np.concatenate([[top], hashes[kept], at[kept]]).astype(np.uint32)


def sketched_anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in a sketch, in text order."""
    n = len(values) // 2
    return values[1 + n :], values[1 : 1 + n]


def in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest row of values that stand in both arrays in the same order."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    start = int(differ[0]) if len(differ) else n
    a, b = a[start:].tolist(), b[start:].tolist()
    places = {}
    for i, value in enumerate(b):
        places.setdefault(value, []).append(i)
    masks = {value: sum(1 << i for i in found) for value, found in places.items() if len(found) > 1}
    # Bit i of `free` is cleared where the longest row grows with b[i].
    free = full = (1 << len(b)) - 1
    for value in a:
        if value in places:
            met = free & (masks.get(value) or 1 << places[value][0])
            free = (free + met | free - met) & full
    return start + len(b) - free.bit_count()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two sketched texts have in common in the same order, from 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    top = min(a[0], b[0])
    a, b = (hashes[hashes <= top] for _, hashes in map(sketched_anchors, (a, b)))
    return 2 * in_order(a, b) / (len(a) + len(b))


def encode(values: np.ndarray) -> str:
    return base64.b64encode(values.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def _positions(batches):
    for batch in batches:
        found = [anchors(x.as_py() or "") for x in batch.column("text")]
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(at) for at, _ in found])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64(), from_pandas=True), pa.array(np.concatenate([at for at, _ in found])),
                                              pa.array(np.concatenate([h for _, h in found]).view(np.int64))], ["doc_id", "at", "anchor"])


def anchor_positions(docs: DataFrame) -> DataFrame:
    """doc_id, at, anchor: every anchor of `docs` (doc_id, text), to join texts by matching places."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_positions, "doc_id long, at long, anchor long")


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text, a null one being empty; equal texts have equal fingerprints."""
    return pd.Series([encode(sketch(x or "")) for x in texts])


@F.pandas_udf(DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1."""
    return pd.Series([likeness(decode(a), decode(b)) for a, b in zip(left, right)])

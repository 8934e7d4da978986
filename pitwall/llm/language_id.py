"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes forwards and backwards and gives every byte position a probability for each
language; a document's probabilities are the means over all its positions. It is trained in numpy by
backpropagation through time on excerpts of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes read in one go; the state starts anew in each such stretch of a text.
STRETCH = 64
#: Units in each direction.
UNITS = 8
#: Labelled documents per language to learn from, and excerpts of STRETCH characters from each.
SAMPLE_DOCS = 600
SAMPLE_EXCERPTS = 4
UNKNOWN = "und"


@dataclass
class Network:
    """Weights for both directions: gates are update, reset and candidate, in this order."""

    languages: list[str]
    bytes_in: np.ndarray  # direction, 3 * UNITS, byte
    recur: np.ndarray  # direction, 3 * UNITS, UNITS
    out: np.ndarray  # language, 2 * UNITS
    bias: np.ndarray  # language, 1


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid of straight lines."""
    return np.clip(0.25 * x + 0.5, 0, 1)


def _read(net: Network, way: int, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each row of `codes` (position, stretch); `keep` gets what backpropagation needs."""
    n, u = codes.shape[1], UNITS
    state, states = np.zeros((u, n), np.float32), np.empty((len(codes), u, n), np.float32)
    table, recur = net.bytes_in[way], net.recur[way]
    for t, code in enumerate(codes):
        given = np.take(table, code, axis=1)
        gates = _gate(given[: 2 * u] + recur[: 2 * u] @ state)
        update, reset = gates[:u], gates[u:]
        candidate = np.tanh(given[2 * u :] + recur[2 * u :] @ (reset * state))
        if keep is not None:
            keep.append((state, update, reset, candidate))
        state = state + update * (candidate - state)
        states[t] = state
    return states


def position_probabilities(net: Network, codes: np.ndarray) -> np.ndarray:
    """Probabilities (position, language, stretch) for bytes laid out as (position, stretch)."""
    both = np.concatenate([_read(net, 0, codes), _read(net, 1, codes[::-1])[::-1]], axis=1)
    scores = np.matmul(net.out, both) + net.bias
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _backwards(net: Network, way: int, codes: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and recurrent weights, from the states' errors."""
    u = UNITS
    table, recur = np.zeros_like(net.bytes_in[way]), np.zeros_like(net.recur[way])
    flow = np.zeros_like(errors[0])
    for t in range(len(codes) - 1, -1, -1):
        state, update, reset, candidate = kept[t]
        flow = flow + errors[t]
        inner = flow * update * (1 - candidate**2)
        through = net.recur[way][2 * u :].T @ inner
        slope = lambda gate, error: 0.25 * error * ((gate > 0) & (gate < 1))
        before = np.concatenate([slope(update, flow * (candidate - state)), slope(reset, through * state), inner])
        recur[: 2 * u] += before[: 2 * u] @ state.T
        recur[2 * u :] += inner @ (reset * state).T
        for row, values in zip(table, before):
            row += np.bincount(codes[t], values, 256)
        flow = flow * (1 - update) + through * reset + net.recur[way][: 2 * u].T @ before[: 2 * u]
    return table, recur


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 192, seed: int = 7) -> Network:
    """Fit a network to labelled excerpts, each language getting the same weight."""
    names, random = sorted(set(languages)), np.random.default_rng(seed)
    small = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    net = Network(names, small(2, 3 * UNITS, 256), small(2, 3 * UNITS, UNITS), small(len(names), 2 * UNITS), np.zeros((len(names), 1), np.float32))
    by_name = {x: [] for x in names}
    for text, name in zip(texts, languages):
        if len(data := text.encode()):
            by_name[name].append(np.frombuffer(data, np.uint8))
    names_left = [i for i, x in enumerate(names) if by_name[x]]
    if len(names_left) < 2:
        return net
    weights = [net.bytes_in, net.recur, net.out, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        length = int(random.integers(8, STRETCH // 2 + 1))
        labels = np.array(names_left)[np.arange(batch) % len(names_left)]
        codes = np.empty((length, batch), np.uint8)
        for i, label in enumerate(labels):
            data = by_name[names[label]][random.integers(len(by_name[names[label]]))]
            start = random.integers(max(1, len(data) - length + 1))
            codes[:, i] = np.resize(data[start : start + length], length)
        kept = [[], []]
        both = np.concatenate([_read(net, 0, codes, kept[0]), _read(net, 1, codes[::-1], kept[1])[::-1]], axis=1)
        scores = np.matmul(net.out, both) + net.bias
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[:, labels, np.arange(batch)] -= 1
        error /= length * batch
        states = np.matmul(net.out.T, error)
        forward = _backwards(net, 0, codes, kept[0], states[:, :UNITS])
        backward = _backwards(net, 1, codes[::-1], kept[1], states[::-1, UNITS:])
        slopes = [np.stack([forward[0], backward[0]]), np.stack([forward[1], backward[1]]),
                  np.einsum("tln,tun->lu", error, both), error.sum((0, 2))[:, None]]
        rate = 0.03 * min(1, step / 20) * (1 - step / (steps + 1))
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[str]) -> np.ndarray:
    """Mean probabilities (document, language) over all byte positions; an empty text has zeros."""
    data = [np.frombuffer(x.encode(), np.uint8) for x in texts]
    counts = [-(-len(x) // STRETCH) for x in data]
    totals, waiting, owners = np.zeros((len(texts), len(net.languages))), [], []

    def settle():
        codes = np.ascontiguousarray(np.concatenate(waiting).reshape(-1, STRETCH).T)
        of = np.concatenate(owners)
        found = position_probabilities(net, codes).sum(0, dtype=np.float64)
        for i, row in enumerate(found):
            totals[:, i] += np.bincount(of, row, len(texts))
        waiting.clear()
        owners.clear()

    for i, (codes, n) in enumerate(zip(data, counts)):
        for start in range(0, n, 2048):  # a text's last stretch is filled up with the text itself
            part = codes[start * STRETCH : (start + 2048) * STRETCH]
            rows = -(-len(part) // STRETCH)
            if len(part) < rows * STRETCH:
                rest = len(part) % STRETCH
                part = np.concatenate([part, np.resize(part[-rest:], STRETCH - rest)])
            waiting.append(part)
            owners.append(np.full(rows, i))
            if sum(map(len, owners)) >= 2048:
                settle()
    if waiting:
        settle()
    return totals / np.maximum(1, np.array(counts) * STRETCH)[:, None]


def learn(docs: DataFrame) -> Network:
    """Train on `docs` (text, lang): excerpts from up to SAMPLE_DOCS different texts of each language, chosen by hash."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["count"] for r in labelled.select("hash", "lang").distinct().groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.2 * SAMPLE_DOCS / n))]), F.col("lang"))
    starts = F.sequence(F.lit(0), F.lit(SAMPLE_EXCERPTS - 1))
    excerpts = F.transform(starts, lambda i: F.substring(F.col("text"), (F.char_length("text") * i / SAMPLE_EXCERPTS).cast("int") + 1, F.lit(STRETCH)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    rows = (labelled.filter(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20))
            .select("lang", "hash", F.array_distinct(excerpts).alias("excerpts")).dropDuplicates(["lang", "hash"])
            .withColumn("place", place).filter(F.col("place") <= SAMPLE_DOCS).select("lang", "excerpts").collect())
    pairs = sorted((text, r["lang"]) for r in rows for text in r["excerpts"] if re.search(r"[^\W\d_]", text))
    return train([t for t, _ in pairs], [lang for _, lang in pairs])


def _labelled(batches, net: Network):
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = document_probabilities(net, [x.as_py() for x in part.column("text")])
            best = found.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(part.num_columns)), pa.array([net.languages[i] for i in best], pa.string()),
                 pa.array(np.clip(found[np.arange(len(best)), best], 0, 1))],
                [*part.schema.names, "lang_pred", "score"])


def with_language(docs: DataFrame, net: Network) -> DataFrame:
    """`docs` with lang_pred and score, the pooled probability of that language.

    A null text or one without a letter gets `und` and a score of 0, as all texts do when the network has
    learned no language. Only text decides; it is read whole. Repeated rows and other columns are kept,
    but for earlier ones named lang_pred and score.
    """
    docs = docs.drop("lang_pred", "score")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(net.languages))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    unknown = docs.filter(~letters).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return docs.filter(letters).mapInArrow(partial(_labelled, net=net), f"{schema}, lang_pred string, score double").unionByName(unknown)

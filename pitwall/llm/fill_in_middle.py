"""Fill-in-the-middle rearrangement of texts, and its exact inverse.

A text is cut at line ends into prefix, middle and suffix. Marks are inserted before each part, and the parts
change places inside the same buffer by rotation: two neighbouring blocks swap when each is reversed and then
both together. As no text that holds a mark is rearranged, the marks tell where the parts lie, and the
opposite rotation gives back the text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import text_slices


@dataclass(frozen=True)
class Plan:
    """Marks of the parts, the share of texts rearranged, and the share of those with the suffix first, in percent."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix, self.suffix, self.middle


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the neighbouring blocks start:cut and cut:end of the buffer by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """The places at which a text can be cut: its start, and the end of each line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends, [len(text)] if text and not text.endswith(b"\n") else []]).astype(np.int64)


def _characters(part: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


def rearrange(doc_id: int | None, text: bytes, plan: Plan) -> tuple[bytes, str, int, int | None, int | None]:
    """The rearranged text, its form (psm, spm or plain), number of lines, and characters of prefix and middle."""
    cuts = line_ends(text)
    lines = len(cuts) - 1
    digest = hashlib.sha256(f"{plan.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or any(mark in text for mark in plan.marks) or chosen % 100 >= plan.percent:
        return text, "plain", lines, None, None
    low, high = (int(cuts[i]) for i in sorted((first % (lines + 1), second % (lines + 1))))
    form = "spm" if order % 100 < plan.suffix_first_percent else "psm"
    buffer = bytearray(text)
    for at, mark in ((high, plan.suffix), (low, plan.middle), (0, plan.prefix)):
        buffer[at:at] = mark
    middle = low + len(plan.prefix)
    suffix = high + len(plan.prefix) + len(plan.middle)
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return bytes(buffer), form, lines, _characters(text[:low]), _characters(text[low:high])


def restore(output: bytes, form: str, plan: Plan) -> bytes:
    """The text that `rearrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    rotate(buffer, buffer.index(plan.suffix), buffer.index(plan.middle if form == "psm" else plan.prefix), len(buffer))
    for mark in (plan.suffix, plan.middle, plan.prefix):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _rearranged(batches, plan: Plan):
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = [rearrange(doc_id.as_py(), text.as_py() or b"", plan) for doc_id, text in zip(part.column("doc_id"), part.column("text"))]
            types = (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                                             ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"])


def _restored(batches, plan: Plan):
    for batch in batches:
        for part in text_slices(batch, "output"):
            texts = [restore(output.as_py(), form.as_py(), plan) for output, form in zip(part.column("output"), part.column("form"))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "text"])


_COLUMNS = "doc_id long, output binary, form string, n long, prefix_chars long, middle_chars long"


def fill_in_middle(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """doc_id, output, form, n, prefix_chars and middle_chars of every row of `docs` (doc_id, text).

    `n` is the number of lines. `form` is psm (prefix, suffix, middle) or spm (suffix, prefix, middle), chosen
    like the cuts by a hash of seed and doc_id, so that equal texts with different ids are cut apart. It is plain,
    with the text as it was and no counts of characters, for texts that are empty, hold a mark or are left out by
    the plan's share. A null text is empty. Repeated rows give repeated rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return docs.mapInArrow(partial(_rearranged, plan=plan), _COLUMNS).withColumn("output", F.col("output").cast("string"))


def restored_texts(rearranged: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """The rows of `fill_in_middle` with their original text, rebuilt from output and form alone."""
    rows = rearranged.withColumn("output", F.col("output").cast("binary"))
    restored = rows.mapInArrow(partial(_restored, plan=plan), f"{_COLUMNS}, text binary")
    return restored.withColumns({"output": F.col("output").cast("string"), "text": F.col("text").cast("string")})

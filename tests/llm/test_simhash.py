"""Fingerprints and their groups equal those of a plain comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import simhash
from pitwall.llm.simhash import close_fingerprints, fingerprint, similar_fingerprints


def groups(values, near):
    """The lowest place reachable from each place by links between near values."""
    group = list(range(len(values)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [root(i) for i in range(len(values))]


def close(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= 2


def plain_fingerprint(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in folded).split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if runs else 0


def test_groups_equal_a_comparison_of_all_pairs(docs):
    rows = similar_fingerprints(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    ids = sorted(texts)
    prints = [plain_fingerprint(texts[i]) for i in ids]
    expected = {i: (p, ids[g]) for i, p, g in zip(ids, prints, groups(prints, close))}
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in rows if r.doc_id is not None} == expected
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


@pytest.mark.parametrize("crowd", [3, 10**6])
def test_links_join_near_values_in_crowds_and_outside(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    random.seed(5)
    values = {random.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for v in list(values)[:30]:
        for _ in range(6):
            values.add(v := v ^ sum(1 << b for b in random.sample(range(64), random.choice([1, 2, 2, 3]))))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    assert all((r.a ^ r.b) & (1 << 64) - 1 for r in links)
    linked = {frozenset((r.a, r.b)) for r in links}
    assert groups(signed, lambda a, b: frozenset((a, b)) in linked) == groups(signed, close)


def test_long_texts_and_odd_characters():
    words = [random.choice(["Alpha", "béta", "漢字", "x\0y"]) for _ in range(70_000)]
    for text in (" ".join(words), " a b c", "ÀB ÀB ÀB ÀB", " \v"):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_no_documents(no_docs):
    assert similar_fingerprints(no_docs).collect() == []


def test_fingerprints_of_hashes_agree_with_spark(docs):
    one = docs.filter("text = 'two words'").select(F.xxhash64("text").alias("h")).first()
    assert fingerprint(b"two words") == one.h % (1 << 64)

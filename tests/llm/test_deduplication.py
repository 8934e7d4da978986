"""Deduplication operators against plain Python versions of what they compute."""

from itertools import combinations

import pytest

import corpus_pipeline
from pitwall.llm.components import connected_components
from pitwall.llm.jaccard_join import BLOCK_ITEMS, BLOCK_ROWS, similar_documents
from pitwall.llm.substring_dedup import without_repeats
from pitwall.llm import jaccard_join


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, texts, k, percent):
    def shingles(text):
        w = [x.lower() for x in words(text)]
        return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()

    sets = {3 * i: shingles(t) for i, t in enumerate(texts)}
    component, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = similar_documents(docs, k, percent).collect()
    assert len(found) == len(texts) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(i, len(s), component[i]) for i, s in sets.items()}
    assert {(r.doc_id, r.n_links) for r in found} == {*links.items(), (None, None)}


def test_every_link_of_a_group_is_counted(spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:at], f"own{at}", *base[at + 1 :]]) for at in range(10, 290, 20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], texts[0]])), "doc_id long, text string")
    for rows, items in ((BLOCK_ROWS, BLOCK_ITEMS), (4, BLOCK_ITEMS), (BLOCK_ROWS, 900)):
        monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", rows)
        monkeypatch.setattr(jaccard_join, "BLOCK_ITEMS", items)
        assert {(r.component_id, r.n_links) for r in similar_documents(docs, 3, 90).collect()} == {(0, len(texts) + 1)}


def test_large_neighbourhoods_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 5)
    base = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join([*base[: 20 + i % 20], f"own{i}", f"own{i}b"][: 22 + i % 20])) for i in range(60)]
    tiled = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", BLOCK_ROWS)
    whole = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    assert tiled == whole and len(set(whole.values())) < 60


def test_passages_of_earlier_documents_are_removed(docs, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        w, gone = words(text), set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), i) < i:
                gone.update(range(j, j + 13))
        expected[3 * i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = without_repeats(docs).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found if r.doc_id is not None} == expected
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    assert sum(n for _, n, _ in expected.values()) > 100


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(50)] + [(70, 60), (60, 70), (5, 5), (None, 3), (80, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {**{i: 0 for i in range(51)}, 60: 60, 70: 60}
    assert len(found) == 53

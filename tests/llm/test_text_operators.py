"""Tokens, leaks, fingerprints, languages and licences on invented texts."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import bpe
from pitwall.llm.decontamination import leaked_items, tiles, without_leaks
from pitwall.llm.language_id import learn, train, with_language
from pitwall.llm import language_id, licences
from pitwall.llm.licences import TEMPLATES, licence_notices, train as train_licences
from pitwall.llm.syncmers import anchor_positions, anchors, in_order, likeness, sketch, sketched_anchors


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_the_merges_of_the_vocabulary(docs, vocabulary, texts):
    ranks = {base64.b64decode(t): int(i) for t, i in (x.split() for x in vocabulary.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=bpe.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    random.seed(5)
    signs = ["a", " ", "\n", "\t", "\xa0", " ", "é", "漢", "🙂", "12", "'s", "the", "ing", "  ", "!", "aaaaaaaa", "\x00", " \n", "<|endoftext|>"]
    tokenizer = bpe.Tokenizer(vocabulary)
    for text in ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(3000)] + ["x" * 20_000]:
        ids = np.frombuffer(tokenizer.encode(text), "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert "".join(tokenizer.decode(ids)) == text
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in found if r.doc_id is not None} == {3 * i: t or "" for i, t in enumerate(texts)}
    assert bpe.checked(docs, vocabulary).count() == len(texts) + 2


def test_new_words_of_many_texts_are_encoded_together(vocabulary, monkeypatch):
    ranks = {base64.b64decode(t): int(i) for t, i in (x.split() for x in vocabulary.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=bpe.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    random.seed(7)
    texts = [" ".join("".join(random.choices("aetionsré漢-.", k=random.randint(1, 20))) for _ in range(40)) for _ in range(100)]
    encode, singly = bpe.Transducer.encode, []
    monkeypatch.setattr(bpe.Transducer, "encode", lambda self, piece: singly.append(piece) or encode(self, piece))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.Tokenizer(vocabulary).encode_each([*texts, ""])]
    assert found == [*map(reference.encode_ordinary, texts), []]
    assert len(singly) <= bpe.FEWEST_RUNS


def test_forgetting_states_changes_no_token(vocabulary, monkeypatch, texts):
    whole = [bpe.Tokenizer(vocabulary).encode(t or "") for t in texts[:20]]
    for name in ("MOST_STATES", "MOST_WORDS"):
        monkeypatch.setattr(bpe, name, 5)
    assert [bpe.Tokenizer(vocabulary).encode(t or "") for t in texts[:20]] == whole


def test_tiles_find_reordered_parts():
    item, text = np.arange(1, 31, dtype=np.uint64), np.concatenate([np.arange(16, 31), [99], np.arange(1, 16), [98] * 50]).astype(np.uint64)
    assert sorted(tiles(item, text, 5)) == [(0, 16, 15), (15, 0, 15)]
    assert tiles(item[:3], text, 5) == []


def test_leaks_are_found_and_clean_documents_stay(spark):
    item = [f"q{i}" for i in range(30)]
    texts = {1: ["a"] * 40 + item + ["b"] * 9, 2: item[15:] + ["x"] + item[:15], 3: item[:9] + ["y"] * 80, 4: ["z"] * 60, 5: [w.upper() for w in item]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (7, ""), (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None), (10, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in leaked_items(docs, benchmark).collect()}
    assert found == {(1, 10): (1.0, 1), (2, 10): (1.0, 2), (5, 10): (1.0, 1)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {3, 4, 6, 7, None}
    assert leaked_items(docs, benchmark.limit(0)).collect() == []


def test_anchors_depend_on_their_own_text():
    random.seed(2)
    passage, before = ("".join(random.choices("abcdefgh éü", k=400)) for _ in range(2))
    at, found = anchors(passage)
    moved, again = anchors(before + passage)
    assert set(zip(at + len(before), found)) <= set(zip(moved, again))
    half = likeness(sketch(passage), sketch(passage[:200] + before[:200]))
    assert likeness(sketch(passage), sketch(passage)) == 1 and 0.3 < half < 0.7 and likeness(sketch(passage), sketch(before)) < 0.1
    assert likeness(sketch(""), sketch("")) == 1 and likeness(sketch(""), sketch("a")) == 0


def test_fingerprints_of_long_texts_show_order_and_short_passages(spark):
    random.seed(4)
    one, two, passage = ("".join(random.choices("abcdefgh éü", k=k)) for k in (20_000, 20_000, 600))
    whole = sketch(one + two)
    assert abs(likeness(whole, sketch(two + one)) - 0.5) < 0.05
    assert abs(likeness(whole, sketch(one)) - 2 / 3) < 0.05
    assert likeness(sketch(one), sketch(two)) == 0 < likeness(sketch(one + passage), sketch(passage + two)) < 0.05
    assert likeness(sketch("a" * 5000), sketch("a" * 5000)) == 1
    found = anchor_positions(spark.createDataFrame([(1, one)], "doc_id long, text string")).collect()
    places, hashes = sketched_anchors(sketch(one))
    assert len(places) > 400 and set(zip(places, hashes)) <= {(r.at, (r.anchor >> 32) % (1 << 32)) for r in found}


def test_rows_in_order_match_a_table_of_all_pairs():
    random.seed(6)
    for _ in range(200):
        a, b = (random.choices(range(6), k=random.randint(0, 12)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert in_order(np.array(a, np.uint32), np.array(b, np.uint32)) == best[-1, -1]


def test_languages_are_told_apart_on_unseen_texts(spark, docs):
    random.seed(1)
    parts = {"aa": ["thing", "ough", "wh", "ed"], "bb": ["ção", "lh", "ões", "que"]}
    text = lambda name: " ".join("".join(random.choices(parts[name], k=2)) for _ in range(12))
    rows = [(i, text(name), name) for i in range(80) for name in parts]
    network = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(i, text(name), name) for i in range(30) for name in parts], "doc_id long, text string, lang string")
    found = with_language(unseen, network).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 58
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é" * 100_000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in with_language(odd, network).orderBy("doc_id").collect()] == [True, True, True, False]
    assert with_language(docs, network).count() == docs.count()
    assert {r.lang_pred for r in with_language(docs, train([], [])).collect()} == {"und"}


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 10)
    monkeypatch.setattr(language_id, "train", lambda texts, languages: list(zip(texts, languages)))
    rows = [("copied text", "aa")] * 300 + [(f"own text {i}", "aa") for i in range(8)] + [(f"other text {i}", "bb") for i in range(200)]
    found = learn(spark.createDataFrame(rows, "text string, lang string"))
    whole = [pair for pair in found if pair in set(rows)]
    assert sorted(text for text, lang in whole if lang == "aa") == sorted({text for text, lang in rows if lang == "aa"})
    assert 0 < sum(lang == "bb" for _, lang in whole) <= 10


def test_documents_without_any_lang_stay_in_the_pipeline(spark):
    rows = [(1, "A clean text.", None), (2, "Ein Text.", None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "A clean text.", "und"), (2, "Ein Text.", "und")]


def test_licence_notices_are_found_by_paragraph(docs):
    notices = docs.filter("doc_id < 30").withColumn("text", F.concat(F.col("text"), F.lit("\nLicensed under the Apache License, Version 2.0.\nnothing here")))
    model = train_licences(docs)
    found = licence_notices(notices, model).collect()
    assert len(found) == notices.count() and {r.family for r in found} == {"apache"} <= set(TEMPLATES)
    assert licence_notices(docs, model).collect() == []


def test_licence_threshold_holds_for_all_paragraphs(spark, monkeypatch):
    """One line, given very often, has the lowest hash; other lines share some words with notices."""
    monkeypatch.setattr(licences, "SAMPLE", 40)
    random.seed(8)
    terms = "software license version public free use terms source permission".split()
    lines = [" ".join(random.choices(terms, k=2) + [f"w{random.randrange(500)}" for _ in range(8)]) for _ in range(600)]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    common = table.orderBy(F.xxhash64(F.split("text", " "))).first().text
    docs = table.union(spark.createDataFrame([(1000 + i, common) for i in range(100)], table.schema))
    model = train_licences(docs)
    scored = model.stages.transform(licences.paragraphs(docs)).select((1 - licences.vector_to_array("chances")[0]).alias("licence"), F.lit(0.0).alias("closest"))
    threshold = licences._threshold(scored.filter(F.col("licence") >= licences.LEAST_CHANCE), scored.count())
    assert scored.filter(F.col("licence") > threshold).count() <= 1

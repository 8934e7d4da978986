"""Rearranged texts equal plain string joins, and give back the text exactly."""

import hashlib
import random
import re

from pitwall.llm.fill_in_middle import Plan, fill_in_middle, rearrange, restore, restored_texts


def plain(doc_id, text, seed=7):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return text, "plain", len(lines), None, None
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if order % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_equals_string_joins_and_is_undone():
    random.seed(4)
    for i in range(5000):
        text = "".join(random.choice(["\n", "a", "é", "漢", "<", "P>", "<M", ">", " ", "🙂", "\r", "b\n"]) for _ in range(random.randrange(12)))
        output, *rest = rearrange(i, text.encode(), Plan())
        assert (output.decode(), *rest) == plain(i, text)
        assert restore(output, rest[0], Plan()).decode() == text


def test_documents(docs):
    rows = restored_texts(fill_in_middle(docs)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert r.text == texts[r.doc_id]
        if r.doc_id is not None:
            assert (r.output, r.form, r.n, r.prefix_chars, r.middle_chars) == plain(r.doc_id, texts[r.doc_id])


def test_a_share_of_texts_and_other_marks(docs, no_docs):
    plan = Plan(b"<|prefix|>", b"<|suffix|>", b"<|middle|>", percent=50, suffix_first_percent=0, seed=1)
    forms = {r.form for r in fill_in_middle(docs.filter("text != ''"), plan).collect()}
    assert forms == {"plain", "psm"}
    assert fill_in_middle(no_docs).collect() == []

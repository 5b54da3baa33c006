"""Exact duplicates against a plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from arboreal.llm import exact_dedup
from arboreal.llm.exact_dedup import exact_duplicates


def _plain(text: str | None) -> str:
    return re.sub(r"[ \t-\r]", "", text or "")


def _expected(rows):
    """(id, keep_id, group_size, text_sha256) of every row, by comparing whole texts."""
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(_plain(text), []).append((-len(text or ""), i is None, i or 0, i))
    return sorted(
        ((i, min(groups[_plain(t)])[3], len(groups[_plain(t)]), hashlib.sha256(_plain(t).encode()).hexdigest()) for i, t in rows), key=str
    )


def _check(docs, rows):
    got = exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == _expected(rows)
    assert sum(r.kept for r in got) == len({_plain(t) for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_odd_texts(docs_of, odd_docs):
    _check(odd_docs, [(r.doc_id, r.text) for r in odd_docs.collect()])


def test_no_documents(docs_of):
    assert exact_duplicates(docs_of([]).limit(0)).collect() == []


@pytest.mark.parametrize("block_bytes", [3, 7, 64])
def test_texts_of_many_blocks(docs_of, monkeypatch, block_bytes):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    texts = ["".join(rng.choice("aé \n") for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += ["abc" * n for n in range(12)] + ["abc" * 5 + "\t", "x" + "abc" * 5, "abcabcabcabcabd"]
    rows = [(i, t) for i, t in enumerate(texts + texts[::2])]
    _check(docs_of(rows), rows)


def test_frequent_keys_take_the_other_way(docs_of):
    rows = [(i, "the same text") for i in range(3_000)] + [(3_000 + i, f"text {i % 500}") for i in range(1_000)]
    _check(docs_of(rows), rows)


def test_texts_that_differ_only_at_the_end_are_told_apart(docs_of):
    long = "0123456789" * 50_000
    rows = [(1, long), (2, long + " "), (3, long + "x"), (4, long[:-1])]
    _check(docs_of(rows), rows)

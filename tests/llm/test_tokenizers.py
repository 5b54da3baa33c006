"""Token counts and BPE ids against the tokenizer libraries, over odd texts and small tree leaves."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from arboreal.llm import bpe_codec, token_counts
from arboreal.llm.common import tokenizer_file

PARTS = ["a", "the", " ", "  ", "\n", "'", "'re", "s", "!", "12", "é", "漢", "\t", "\r\n", "▁", "\U0001f642", "\x1c", "　"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 200))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [3, 17, 64])
def test_tree_gives_the_ids_of_the_whole_text(leaf):
    encoder = bpe_codec.load_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in [*random_texts(400), "ab" * 500]:
        ids = bpe_codec.encode(encoder, text, leaf)
        assert ids.tolist() == encoder.encode_ordinary(text)
        assert bpe_codec.decode(encoder, ids, leaf) == text.encode()


@pytest.mark.parametrize("leaf", [32, 64, 1_024])
def test_parts_of_one_long_piece_are_joined(leaf):
    encoder = bpe_codec.load_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    for letters in ["abcdeinrst", "的一是不了人我在有他", "กขคงจฉชซฌญาิี", "0123456789", " \n\t", "-=", "'!", "the'restllv"]:
        for _ in range(12):
            text = "x's " + "".join(rng.choices(letters, k=rng.randint(leaf, 6 * leaf))) + rng.choice(["", "'re", " end", "。x"])
            assert bpe_codec.encode(encoder, text, leaf).tolist() == encoder.encode_ordinary(text)


def test_only_windows_are_encoded_again(monkeypatch):
    encoder = bpe_codec.load_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    seen, plain = [], bpe_codec._encode
    monkeypatch.setattr(bpe_codec, "_encode", lambda e, text: seen.append(len(text)) or plain(e, text))
    for text in ["漢字かな交じり文" * 20_000, "word, " * 30_000, "一二三四五。" * 30_000]:
        seen.clear()
        bpe_codec.encode(encoder, text)
        assert max(seen) <= bpe_codec.LEAF and sum(seen) < 1.3 * len(text)


def test_digests_of_whole_documents(spark, tmp_path, odd_docs):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoder = bpe_codec.load_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    model = token_counts.load_processor(tokenizer_file("piece_bpe_32k.model"))
    ids, lengths = [], []
    for r in odd_docs.collect():
        text = r.text or ""
        tokens = encoder.encode_ordinary(text)
        ids.append((r.doc_id, len(tokens), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, tokens)), text))))
        lengths.append((r.doc_id, len(text.encode()), n := len(model.encode(text)), n > 4096))
    assert Counter(map(tuple, bpe_codec.run_bpe_digests(spark, str(tmp_path)).collect())) == Counter(ids)
    assert Counter(map(tuple, token_counts.run_token_lengths(spark, str(tmp_path)).collect())) == Counter(lengths)


def test_word_lengths_add_up_to_the_text():
    path = tokenizer_file("piece_bpe_32k.model")
    lengths = token_counts.WordLengths(path, {})
    for text in random_texts(600):
        assert sum(map(lengths.__getitem__, token_counts.words_of(text))) == len(token_counts.load_processor(path).encode(text))


def test_documents_with_odd_texts(odd_docs):
    model, ranks = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.tiktoken")
    rows = {(r.doc_id, r.text or "") for r in odd_docs.collect()}
    texts = dict(rows)
    counted = token_counts.count_tokens(odd_docs, model).collect()
    coded = bpe_codec.encode_documents(odd_docs, ranks).collect()
    assert len(counted) == len(coded) == odd_docs.count()
    for r in counted:
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(token_counts.load_processor(model).encode(texts[r.doc_id])))
    for r in coded:
        assert r.ids == bpe_codec.load_encoder(ranks).encode_ordinary(texts[r.doc_id]) and bytes(r.decoded) == texts[r.doc_id].encode()


def test_empty_table(docs_of):
    assert token_counts.count_tokens(docs_of([]), tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert bpe_codec.encode_documents(docs_of([]), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_very_long_words_are_counted_but_not_remembered(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    lengths = token_counts.WordLengths(path, {})
    long = "的一是不了人我在有他" * 50
    assert lengths[long] == lengths[long] == len(token_counts.load_processor(path).encode(long))
    assert lengths["tree"] and set(lengths) == {"tree"}
    docs = spark.createDataFrame([(i, f"{long} tree") for i in range(3)], "doc_id long, text string")
    assert token_counts.frequent_words(docs) == ["tree"]

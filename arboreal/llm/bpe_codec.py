"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is halved until its parts are short.  The parts are encoded on their
own, and two neighbours are joined by encoding again only a window around
their border.  The window grows until no token outside it can change:

* Between pieces of the split pattern it ends where a new piece always
  starts, whatever surrounds it: at a blank after a visible character, or at
  a punctuation mark after a letter.
* Inside one long piece, such as a paragraph without blanks, it ends where
  the two tokens on either side stay apart when encoded together.  Merges
  happen by rank alone, so tokens that stay apart from both neighbours are
  those of the whole piece.

Decoding cuts the ids the same way and concatenates bytes up the tree.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import map_texts, read_table, tokenizer_file

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters (or ids) that one leaf of the tree holds at most.
LEAF = 1_024

_BORDER = re.compile(r"(?<=\S)[ \n]|(?<=[^\W_])[!-/:-@、。，．！？；：]")
_BLANKS_OR_MARKS = re.compile(r"[ \t\n]+|[!-/:-@]+")


@functools.cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file (base64 token and rank on each line), kept per worker process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoder.encode_ordinary(text), np.int32)


def _last_border(text: str, low: int, cut: int) -> int:
    """The nearest sure piece start at or before ``cut``, or ``low``."""
    width = 64
    while True:
        start = max(low, cut - width)
        found = [m.start() for m in _BORDER.finditer(text, start, cut + 1) if m.start() > start]
        if found or start == low:
            return found[-1] if found else low
        width *= 4


def _next_border(text: str, cut: int, high: int) -> int:
    """The nearest sure piece start after ``cut``, or ``high``."""
    found = _BORDER.search(text, cut + 1, high)
    return found.start() if found else high


def _in_one_piece(text: str) -> bool:
    return text.isalpha() or text.isdecimal() or _BLANKS_OR_MARKS.fullmatch(text) is not None


def _join_inside(encoder: tiktoken.Encoding, left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray | None:
    """Joins two parts of one piece that reaches ``reach`` bytes to both sides, or None if that is too short."""

    def merged(*tokens: np.ndarray) -> list[int]:
        return encoder._encode_single_piece(encoder.decode_bytes(np.concatenate(tokens).tolist()))

    k = 4
    while k < min(len(left), len(right)):
        if max(len(encoder.decode_bytes(x.tolist())) for x in (left[-k - 1 :], right[: k + 1])) > reach:
            return None
        window = np.array(merged(left[-k:], right[:k]), np.int32)
        ends = (left[-k - 1 : -k], window[:1]), (window[-1:], right[k : k + 1])
        if all(merged(a, b) == [a[0], b[0]] for a, b in ends):
            return np.concatenate([left[:-k], window, right[k:]])
        k *= 2
    return None


def encode(encoder: tiktoken.Encoding, text: str, leaf: int = LEAF) -> np.ndarray:
    """Token ids of ``text``, equal to encoding it in one go."""
    near = leaf // 4

    def part(low: int, high: int) -> np.ndarray:
        if high - low <= leaf:
            return _encode(encoder, text[low:high])
        middle = (low + high) // 2
        return join(part(low, middle), part(middle, high), low, middle, high)

    def join(left: np.ndarray, right: np.ndarray, low: int, middle: int, high: int) -> np.ndarray:
        if _in_one_piece(text[middle - near : middle + near]):
            # The three characters at the far ends may belong to a contraction or another piece.
            inside = _join_inside(encoder, left, right, near - 3)
            if inside is not None:
                return inside
        start = _last_border(text, low, middle)
        if start == middle:
            return np.concatenate([left, right])
        end = _next_border(text, middle, high)
        kept_left = left[: len(left) - len(_encode(encoder, text[start:middle]))]
        kept_right = right[len(_encode(encoder, text[middle:end])) :]
        return np.concatenate([kept_left, _encode(encoder, text[start:end]), kept_right])

    return part(0, len(text))


def decode(encoder: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF) -> bytes:
    """Bytes of the ids: halves decoded separately and concatenated."""
    if len(ids) <= leaf:
        return encoder.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(encoder, ids[:middle], leaf) + decode(encoder, ids[middle:], leaf)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and the bytes they decode to: (id, ids, decoded).

    A null text counts as empty and gives no ids.  A very long text costs time
    in proportion to its length, with or without blanks.  Repeated rows each
    give a row, an empty table gives none, and other columns are not read.
    """

    def work(texts: list[str | None]) -> list:
        encoder = load_encoder(rank_file)
        ids = [encode(encoder, t or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(ends, flat), [decode(encoder, x) for x in ids]]

    outputs = {"ids": ("array<int>", pa.list_(pa.int32())), "decoded": ("binary", pa.binary())}
    return map_texts(docs, id_col, text_col, outputs, work)


def run_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

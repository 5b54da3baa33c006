"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits agree, up to one
bit, in one of their two 32-bit halves.  Each half is a table: a fingerprint is
filed under its own half and looks up the half itself and its neighbours at
one bit.  Of two halves that differ in one bit exactly one has that bit unset,
so looking up only the neighbours with one more bit set finds every pair.
Matches are kept when the whole fingerprints are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import cut, map_texts, read_table
from arboreal.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42

_HALVES = 2
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words.

    ASCII capitals count as small letters and ASCII white space separates
    words.  A bit is set if more than half of the shingle hashes have it.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles: Iterator[tuple[bytes, ...]] = iter([tuple(tokens)])
    else:
        shingles = zip(*(tokens[i:] for i in range(words)), strict=False)
    total = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    hashes = map(lambda s: xxhash.xxh64_intdigest(b" ".join(s), SEED), shingles)
    for start in range(0, total, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint: (id, fp)."""
    return map_texts(docs, id_col, text_col, {"fp": ("bigint", pa.int64())}, lambda texts: [[fingerprint(t, words) for t in texts]])


def close_pairs(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints in column ``fp`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits < 2 * _HALVES:
        raise ValueError("two halves searched to one bit find distances up to 3")
    half = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("fp").cast("long").bitwiseAND(0xFFFFFFFF).alias("key")), F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fp", 32).alias("key"))))
    filed = codes.select("fp", half.alias("at")).select("fp", "at.side", "at.key")
    bits = F.array(*[F.lit(1 << i) for i in range(32)])
    ball = F.concat(F.array("key"), F.transform(F.filter(bits, lambda b: F.col("key").bitwiseAND(b) == 0), lambda b: F.col("key").bitwiseOR(b)))
    asked = filed.select(F.col("fp").alias("a"), "side", F.explode(ball).alias("key"))
    found = filed.withColumnRenamed("fp", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (asked["side"] == found["side"]) & (asked["key"] == found["key"])
    return asked.join(found, same & near & (F.col("a") != F.col("b"))).select("a", "b")


def simhash_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of near-duplicate documents: (id, fp, component_id).

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest id reachable by links.  Null and blank texts
    share fingerprint 0 and link like any other.  Repeated rows each give a
    row; an empty table gives none.  Links are sought between different
    fingerprints only, so a text copied any number of times costs one lookup.
    """
    marked = cut(fingerprints(docs, words, id_col, text_col))
    codes = cut(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    roots = cut(connected_components(close_pairs(codes.select("fp"), max_bits)))
    rooted = codes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = cut(rooted.join(least, "root").select("fp", "component_id"))
    return marked.join(classes, "fp").select(id_col, "fp", "component_id")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Benchmark passages in training texts, found by spaced seeds.

Both sides are read as windows of 13 words.  The positions of a window fall
into four interleaved classes, and each seed hashes two classes and ignores
the other two.  Two replaced words spoil at most two classes, so one of the
six seeds still agrees.  Training and benchmark windows are joined on the
seeds, and a match counts if at least 11 of the 13 words are equal.
Benchmark items of 8 to 12 words are looked up whole: a seed for each such
length covers all positions, and every word must be equal.

Before the join a bit table of fixed size, built from the benchmark's seeds,
drops nearly all training windows where they are read.  It has no false
negatives, so a benchmark of any size loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import SLICE_ROWS, cut, read_table

WINDOW, CLASSES, MIN_EQUAL = 13, 4, 11

#: Words of the shortest benchmark item that is looked for; shorter ones are everyday phrases.
MIN_ITEM = 8

#: Bits in the table of benchmark seeds.
TABLE_BITS = 1 << 24

_WORD = re.compile(r"\w+")
_SEEDS = list(combinations(range(CLASSES), 2))
_FACTORS = [xxhash.xxh64_intdigest(f"position {i}") | 1 for i in range(WINDOW)]
_KNOWN_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = WordHashes()


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of every window of hashed words under every seed: one row per seed."""
    n = max(0, len(words) - WINDOW + 1)
    classes = np.zeros((CLASSES, n), np.uint64)
    for i, factor in enumerate(_FACTORS):
        classes[i % CLASSES] += words[i : i + n] * np.uint64(factor)
    return np.stack([classes[a] + classes[b] + np.uint64(s) for s, (a, b) in enumerate(_SEEDS)])


def whole_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every window of ``size`` hashed words, over all its positions."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, len(_SEEDS) + size, np.uint64)
    for i, factor in enumerate(_FACTORS[:size]):
        total += words[i : i + n] * np.uint64(factor)
    return total


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(TABLE_BITS - 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def seed_windows(texts: DataFrame, id_col: str, text_col: str, table: np.ndarray | None = None, sizes: Sequence[int] = ()) -> DataFrame:
    """Windows under each seed: (id, seed, words), words as 32-bit hashes.

    With a ``table`` of benchmark seeds, only windows in it, and also whole
    windows of the ``sizes`` that short items have.  Without one, the texts
    are the benchmark's, and a short one is a single window.
    """
    kind = texts.schema[id_col].dataType.simpleString()
    shared = None if table is None else texts.sparkSession.sparkContext.broadcast(table)
    fields = [pa.int64(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                lists = [_WORD.findall((t or "").lower()) for t in batch.column(1).to_pylist()]
                lengths = np.array([len(x) for x in lists])
                ends = np.cumsum(lengths)
                words = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(lists)), np.uint64, ends[-1])
                for size in (WINDOW, *(sizes if shared else range(MIN_ITEM, WINDOW))):
                    hashes = seed_hashes(words) if size == WINDOW else whole_hashes(words, size)[None]
                    if shared is None:
                        seed, at = np.nonzero(np.ones_like(hashes, dtype=bool))
                    else:
                        seed, at = np.nonzero(_in_table(shared.value, hashes))
                        again = _in_table(shared.value, hashes[seed, at] >> np.uint64(32))
                        seed, at = seed[again], at[again]
                    owner = np.searchsorted(ends, at, side="right")
                    inside = at + size <= ends[owner]
                    if shared is None and size < WINDOW:
                        inside &= lengths[owner] == size
                    seed, at, owner = seed[inside], at[inside], owner[inside]
                    flat = words.astype(np.uint32).view(np.int32)[at[:, None] + np.arange(size)].ravel()
                    windows = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * size, flat)
                    arrays = [batch.column(0).take(pa.array(owner)), pa.array(hashes[seed, at].view(np.int64), fields[0]), windows]
                    yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "seed", "words"])

    return texts.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, seed long, words array<int>")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """The seeds' bits, gathered as 64-bit words: never more rows than the table has words."""
    slots = F.explode(F.array(F.col("seed").bitwiseAND(TABLE_BITS - 1), F.shiftrightunsigned("seed", 32).bitwiseAND(TABLE_BITS - 1)))
    bits = windows.select(slots.alias("s")).groupBy(F.shiftright("s", 6).alias("w")).agg(F.expr("bit_or(shiftleft(1L, int(s & 63)))").alias("bits"))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    for row in bits.collect():
        table[row.w] = row.bits
    return table.view(np.uint8)


def find_passages(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", test_id: str = "item_id", test_text: str = "text"
) -> DataFrame:
    """Documents that hold a passage of a test item: (id, test_id, equal_words), one row per pair.

    ``equal_words`` is the best count in a window of 13 words, from 11 on, or
    the length of a test item of 8 to 12 words that is found whole.  Words are
    runs of letters and digits, whatever their case.  Texts or test items with
    under 8 words, null ones too, give no row: so short an overlap says
    nothing.  Very long texts are searched to their end.  Repeated rows count
    once; an empty side gives none.
    """
    known = cut(seed_windows(tests.withColumn("_test", F.col(test_id)).select("_test", F.col(test_text).alias("_text")), "_test", "_text"))
    sizes = sorted(r.n for r in known.select(F.size("words").alias("n")).distinct().collect() if r.n < WINDOW)
    hits = seed_windows(docs, id_col, text_col, _bit_table(known), sizes)
    known = known.distinct().select(F.col("_test").alias("item"), F.col("seed").alias("test_seed"), F.col("words").alias("test_words"))
    equal = F.size(F.filter(F.zip_with("words", "test_words", lambda a, b: a == b), lambda same: same))
    enough = F.when(F.size("test_words") < WINDOW, F.size("test_words")).otherwise(MIN_EQUAL)
    pairs = hits.join(known, (F.col("seed") == F.col("test_seed")) & (F.size("words") == F.size("test_words")) & (equal >= enough))
    return pairs.groupBy(id_col, F.col("item").alias(test_id)).agg(F.max(equal).alias("equal_words"))


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the benchmark item."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

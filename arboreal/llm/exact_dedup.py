"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size.  The different blocks are sorted and
numbered, so every block has an integer name; adjacent names form pairs, the
different pairs are sorted and numbered in turn, and so on until each document
is down to one name.  Two documents share it exactly if their texts are equal.

Only the first step touches text.  Blocks are looked up by a 128-bit
fingerprint; that no two different blocks share one is checked on the blocks
themselves, and other fingerprints are taken if any do.  All later steps move
a few numbers per block.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import cut, read_table

#: Bytes of a block.
BLOCK_BYTES = 16_384

#: A key held by more than this share of all rows is looked up in a broadcast table, which so has fewer rows than the inverse.
HOT_SHARE = 0.001

#: White space that makes no difference between texts.
_BLANKS = "[\\x20\\x09-\\x0D]+"


def _join_spread(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row per key and, in ``uses``, how many of the rows hold it.

    Frequent keys are few, so their part of the table is broadcast and no task gets all their rows.
    """
    hot = F.col("uses") > max(1000.0, rows.count() * HOT_SHARE)
    frequent = F.broadcast(table.where(hot))
    rest = rows.join(frequent.select(*keys), keys, "left_anti").join(table.where(~hot), keys)
    return rows.join(frequent, keys).unionByName(rest)


def _named(parts: DataFrame) -> DataFrame:
    """The parts with the ``name`` of their pair (x, y): its number in the sorted list of different pairs."""
    different = parts.groupBy("x", "y").agg(F.count("*").alias("uses"))
    names = cut(different.sortWithinPartitions("x", "y").withColumn("name", F.monotonically_increasing_id()))
    return cut(_join_spread(parts, names, ["x", "y"]).drop("x", "y", "uses"))


def _blocks(texts: DataFrame, seed: int) -> DataFrame:
    """Each text's blocks with their number, place and fingerprint (x, y); an empty text is one empty block."""
    count = F.greatest(F.ceil(F.octet_length("plain") / BLOCK_BYTES), F.lit(1)).cast("int")
    placed = texts.withColumn("blocks", count).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.substring(F.col("plain").cast("binary"), F.col("place") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))
    return placed.withColumn("block", block).withColumns({"x": F.xxhash64("block", F.lit(seed)), "y": F.xxhash64("block", F.lit(seed + 1))})


def _telling_seed(texts: DataFrame) -> int:
    """A seed with which no two different blocks of these texts share a fingerprint."""
    seed = 0
    while True:
        different = _blocks(texts, seed).select("x", "y", "block").distinct()
        if different.groupBy("x", "y").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return seed
        seed += 2


def _paired(parts: DataFrame) -> DataFrame:
    """Joins the names of adjacent parts to pairs; a last part without a partner gets -1, which is no name."""
    odd = F.col("place") % 2 == 1
    return parts.groupBy("row", F.shiftright("place", 1).alias("place")).agg(
        F.ceil(F.max("blocks") / 2).cast("int").alias("blocks"),
        F.max("doc").alias("doc"),
        F.max(F.when(~odd, F.col("name"))).alias("x"),
        F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("y"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts: (id, keep_id, group_size, kept, text_sha256), one row per document.

    Texts are equal if they are after taking out blanks, tabs and line breaks;
    null counts as empty.  Of equal texts the one with the most characters
    stays, white space included, then the one with the smallest id; a missing
    id comes last.  Repeated rows each count, and only one of them stays.
    Texts of any length are compared whole.  An empty table gives no rows.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("length"), F.regexp_replace(text, _BLANKS, "").alias("plain"))
    seed = _telling_seed(texts.select("plain"))
    numbered = texts.withColumns({"row": F.monotonically_increasing_id(), "sha": F.sha2(F.col("plain").cast("binary"), 256)})
    facts = F.when(F.col("place") == 0, F.struct("id", "length", "sha")).alias("doc")
    parts = cut(_blocks(numbered, seed).select("row", "place", "blocks", facts, "x", "y"))
    whole = []
    # Each step halves the parts of a document, so the longest text sets their number.
    while not whole or not parts.isEmpty():
        named = _named(parts)
        whole.append(named.where("blocks = 1").select(F.lit(len(whole)).alias("step"), "name", "row", "doc.*"))
        parts = cut(_paired(named.where("blocks > 1")))
    rows = functools.reduce(DataFrame.unionByName, whole)
    first = F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("lacks_id"), "id", "row")).alias("first")
    groups = cut(rows.groupBy("step", "name").agg(F.count("*").alias("uses"), first))
    return _join_spread(rows, groups, ["step", "name"]).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("uses").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group, size and verdict of every document, with a digest of its text."""
    return exact_duplicates(read_table(spark, folder, "documents"))

"""Prepares a document corpus for training: quality, repeated lines, near-duplicates, test passages, tokens.

Every stage is a function of the session, the documents left so far and the
folder of tables; it returns the documents that go on, the last one their
tokens.  ``run`` writes each stage's result and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.bpe_codec import encode_documents
from arboreal.llm.common import cut, read_table, sized_broadcast, tokenizer_file
from arboreal.llm.decontaminate import find_passages
from arboreal.llm.line_dedup import drop_repeated_lines
from arboreal.llm.quality_model import judge_quality, trusted_documents
from arboreal.llm.simhash import simhash_groups
from arboreal.sources.storage import new_work_dir

#: Rows up to which a table of dropped ids is broadcast.
BROADCAST_ROWS = 4_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped; one without an id stays."""
    ids = cut(dropped.select("doc_id").distinct())
    return docs.join(sized_broadcast(ids, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that read unlike the trusted ones of their language.

    Null and empty texts stay, as does everything if nothing is trusted.
    Repeated rows share one verdict.  Very long texts are read whole.
    """
    return _without(docs, judge_quality(docs, trusted_documents(read_table(spark, folder, "labels"))).where("not kept"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that repeat an earlier line of any document, and counts the characters again.

    Every document stays, even if no line of it is left.  A null text stays null.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Null, empty and blank texts are duplicates of each other.  Rows that repeat
    an id stay or go together.
    """
    return _without(docs, simhash_groups(docs).where("doc_id <> component_id"))


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item, wherever it stands in the text.

    Null and empty texts hold none and stay, as does everything if the benchmark is empty.
    """
    return _without(docs, find_passages(docs, read_table(spark, folder, "benchmark")))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with the text they decode to; a null text counts as empty."""
    coded = encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("test_passages", drop_test_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the folder's documents and returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{work}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

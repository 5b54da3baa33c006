"""Shared pieces of the text operators: reading texts in tasks, cutting lineage, sized broadcasts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.sources.storage import shared_dir

#: Rows turned into Python strings at a time, so that a batch of very long texts stays small.
SLICE_ROWS = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcasting only if it has at most ``max_rows`` rows; else the planner shuffles."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    outputs: dict[str, tuple[str, pa.DataType]],
    work: Callable[[list[str | None]], list],
) -> DataFrame:
    """One output row per document: its id and what ``work`` returns for a list of texts.

    ``outputs`` gives each column's SQL and Arrow type; ``work`` returns one
    sequence per column.  Only the id and the text leave the scan, so other
    columns of ``docs`` neither cost anything nor clash with the outputs.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"`{n}` {sql}" for n, (sql, _) in outputs.items())])
    names, types = [id_col, *outputs], [t for _, t in outputs.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                columns = work(batch.column(1).to_pylist())
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)

"""Append-only tables for deliveries and streams.

A batch adds only its own rows, and readers take what counts from all rows,
such as each tree's latest record.  Adding the same batch twice changes
nothing that they see, so a stopped step is simply done again: no row can be
lost or counted double, and nothing is ever replaced in place.

Once the added rows outnumber those of the base, the rows that still count
are written to a new folder as the next base.  Readers move there with one
small file, written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_present(spark: SparkSession, path: str, schema: StructType | str, kind: str = "parquet") -> DataFrame:
    """The rows of a folder, or none while it doesn't exist."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class CurrentFolder:
    """Remembers which folder readers use.  ``move`` switches them all at once, by adding one small file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def get(self):
        """The row (number, folder, label, size) of the last move, or None before the first."""
        moves = read_if_present(self.spark, self.path, "number long, folder string, label string, size long", "json")
        return moves.orderBy(F.desc("number")).first()

    def move(self, folder: str, label: str = "", size: int = 0) -> None:
        last = self.get()
        number = last.number + 1 if last else 1
        row = self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in {"number": number, "folder": folder, "label": label, "size": size}.items()])
        row.coalesce(1).write.mode("append").json(self.path)


class RecordLog:
    """A table that only grows.  ``keep`` reduces its rows to those that count."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keep: Callable[[DataFrame], DataFrame], least_rows: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = keep
        self.least_rows = least_rows
        self._base = CurrentFolder(spark, f"{self.path}/current")

    def _folder(self) -> str:
        base = self._base.get()
        return base.folder if base else f"{self.path}/first"

    def append(self, rows: DataFrame) -> None:
        folder = self._folder()
        rows.select(*self.schema.fieldNames()).write.mode("append").parquet(folder)
        if self._base.get() is None:
            # What comes first is the base that later rows are measured against.
            self._base.move(folder, size=self.rows().count())

    def rows(self) -> DataFrame:
        """All rows, also those that no longer count."""
        return read_if_present(self.spark, self._folder(), self.schema)

    def read(self) -> DataFrame:
        """The rows that count."""
        return self.keep(self.rows())

    def tidy(self) -> None:
        """Starts a new base of the rows that count if more rows were added than the present one holds."""
        base = self._base.get()
        if self.rows().count() > 2 * max(self.least_rows, base.size if base else 0):
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Writes ``rows`` to a new folder and moves readers there once it is complete; the old folder stays."""
        folder = f"{self.path}/base-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        self._base.move(folder, size=self.spark.read.parquet(folder).count())

"""Where the engine writes: the shared work folder, star snapshots, backups and layouts.

Parquet folders cannot be updated in place or atomically, so every table of
the star is an external table in the session catalog whose location points
at one complete snapshot folder.  Publishing writes a new folder and only
then moves the table's location to it, so readers see either the old or the
new snapshot, never a partial one, and a failed write leaves the old one
readable.  Snapshot folders live under the cluster's shared folder named by
``spark.checkpoint.dir``, never on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arboreal.schema import FACT_COLUMNS, FACT_SCHEMA, STAR_SCHEMAS

CLUSTER_KEYS = ("n_distrito", "n_barrio", "n_parque", "cod_especie")
_PLACE = "_place"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder this session writes to: its checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or a folder set on the
    context).  Only a local session with none configured gets a fresh
    temporary folder; a cluster session without one is refused, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="arboreal-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder was fully written (its commit marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def backup_fact(fact: DataFrame, path: str) -> DataFrame:
    """Writes the uncleaned fact to ``path`` and returns it read back.

    Refuses to overwrite an existing backup: the write fails if ``path``
    exists, so a rerun can never replace the pre-cleaning copy.
    """
    fact.write.mode("errorifexists").parquet(path)
    return fact.sparkSession.read.schema(fact.schema).parquet(path)


def back_up_once(fact: DataFrame, path: str) -> str:
    """Makes sure that one complete backup exists and returns where.

    A backup that was stopped half-way stays as it is, and the next free name
    (``path-2`` and so on) is written instead, so a rerun can go on.
    """
    attempt = 1
    while True:
        target = path if attempt == 1 else f"{path}-{attempt}"
        if is_complete(fact.sparkSession, target):
            return target
        try:
            backup_fact(fact, target)
            return target
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
        attempt += 1


def _interleaved_place(fact: DataFrame, keys: Sequence[str], bits: int = 4) -> Column:
    """A number that lies close for rows that are close in every one of ``keys``.

    Each key is cut into 2^bits ranges with about as many trees each; the
    bits of the ranges' numbers are interleaved, the highest first.
    """
    # Seven characters keep the order of texts and fit a whole number.
    number = {
        k: F.conv(F.rpad(F.hex(F.substring(k, 1, 7)), 14, "0"), 16, 10).cast("bigint") if isinstance(fact.schema[k].dataType, StringType) else F.col(k)
        for k in keys
    }
    shares = [i / 2**bits for i in range(1, 2**bits)]
    limits = fact.agg(*[F.percentile_approx(n, shares, 1000).alias(k) for k, n in number.items()]).first()
    place = F.lit(0)
    for i, k in enumerate(keys):
        within = sum((F.coalesce((number[k] > limit).cast("int"), F.lit(0)) for limit in limits[k] or []), F.lit(0))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(within, bit).bitwiseAND(F.lit(1)), bit * len(keys) + i)
    return place


def write_clustered_fact(fact: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes the fact laid out for access by district, neighbourhood, park and species.

    Files are split into one folder per district, so a district filter reads
    only its folder.  Within it, trees that are close in neighbourhood, park
    and species at once lie together, so each file and row group spans few
    values of every key and a filter on any of them skips the others.  Rows
    are range-partitioned on this order, so a district holding a third of the
    trees is still written by many tasks.
    Returns the written fact read back, columns in their usual order.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("n_distrito").asc_nulls_last(), F.col(_PLACE), *[F.col(k).asc_nulls_last() for k in (*CLUSTER_KEYS[1:], "cod_num")]]
    (
        fact.withColumn(_PLACE, _interleaved_place(fact, CLUSTER_KEYS[1:]))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .drop(_PLACE)
        .write.mode("errorifexists")
        .partitionBy("n_distrito")
        .parquet(path)
    )
    return read_fact(spark, path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Reads a tree fact folder (flat or split by district) with its declared types."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


class StarStore:
    """A database of star tables in the session catalog, published as snapshots.

    Each table is an external Parquet table; ``publish`` writes a new
    snapshot folder under ``root`` and then points the table at it.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")

    def table_name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def reset(self) -> None:
        """Drops and recreates the database (its snapshot folders are left in place)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{self.root}/{self.database}.db'")

    def create_star_tables(self) -> None:
        """Creates the five star tables, typed and empty."""
        for table, schema in STAR_SCHEMAS.items():
            self.create(table, self.spark.createDataFrame([], schema))

    def create(self, table: str, df: DataFrame) -> None:
        name = self.table_name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        path = self.snapshot_path(table, "initial")
        df.limit(0).write.mode("overwrite").parquet(path)
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)

    def snapshot_path(self, table: str, version: str) -> str:
        return f"{self.root}/{self.database}/{table}/v-{version}"

    def publish(self, table: str, df: DataFrame, version: str | None = None) -> DataFrame:
        """Writes ``df`` as a new snapshot of ``table`` and switches readers to it.

        With a ``version``, a snapshot already completely written under that
        version is reused instead of written again, so a job rerun after a
        stop resumes where it left off.
        """
        path = self.snapshot_path(table, version or uuid.uuid4().hex[:12])
        if not (version and is_complete(self.spark, path)):
            df.write.mode("overwrite").parquet(path)
        name = self.table_name(table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Adds rows to the table's current snapshot; the new files appear when the write commits."""
        df.select(*self.read(table).columns).write.mode("append").parquet(self.location(table))
        self.spark.catalog.refreshTable(self.table_name(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.table_name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(table)}").filter(
            F.col("col_name") == "Location"
        )
        return rows.first()["data_type"]

"""Parquet tables in the cluster's shared storage, and the records that say which are current.

Each build writes into a fresh run folder under the shared folder the cluster names in
`spark.checkpoint.dir`. Every table is written in full and read back, so the next layer reads saved
data rather than recomputing the lineage. When all tables of a build are there, one small record
names their folders and row counts: from then on they are the current ones. A build that stops
before that is never found, and the next one starts from the raw feeds.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RECORD_SCHEMA = "number long, table_name string, path string, row_count long"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, as configured on the session.

    Only a session on a single machine may leave it unset; its tables then go to the SQL warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Dataset.checkpoint() at the configured shared folder and return it."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tarmac/{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"


class Records:
    """Finished builds in order, each with the folder and row count of every table it wrote.

    A record is a single file, so it is there whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{shared_root(spark)}/tarmac/records"

    def all(self) -> DataFrame:
        try:
            return self.spark.read.schema(RECORD_SCHEMA).parquet(self.folder)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RECORD_SCHEMA)

    def add(self, tables: DataFrame) -> DataFrame:
        """Make a build current: `tables` has table_name, path and row_count. Returns the written record."""
        last = self.all().agg(F.max("number")).first()[0]
        path = f"{self.folder}/record=r{uuid.uuid4().hex}"
        number = F.lit((last or 0) + 1).cast("long").alias("number")
        tables.select(number, "table_name", "path", "row_count").coalesce(1).write.parquet(path)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(path)

    def read(self, name: str, back: int = 0) -> DataFrame:
        """Table `name` as its newest finished build left it, or as the build `back` places earlier did."""
        newest = self.all().where(F.col("table_name") == name).orderBy(F.desc("number"), F.desc("path")).limit(back + 1).collect()
        if len(newest) <= back:
            raise LookupError(f"no such build of {name} is recorded in {self.folder}")
        return self.spark.read.parquet(newest[back].path)


class TableStore:
    """The tables of one build, written in full under one root folder by layer and name."""

    def __init__(self, spark: SparkSession, root: str, records: Records | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = records
        self._rows: dict[tuple[str, str], Column] = {}

    def path(self, name: str, layer: str = "core") -> str:
        return f"{self.root}/{layer}/{name}"

    def save(self, df: DataFrame, name: str, layer: str = "core", rows: Column | None = None) -> DataFrame:
        """Write table `name` of `layer` and return the saved table.

        A build writes each table once: a name that already exists under the root is an error. `rows`
        counts the table's rows for the record where one stored row stands for several.
        """
        df.write.mode("errorifexists").parquet(self.path(name, layer))
        self._rows[layer, name] = F.count(F.lit(1)) if rows is None else rows
        return self.load(name, layer)

    def load(self, name: str, layer: str = "core") -> DataFrame:
        return self.spark.read.parquet(self.path(name, layer))

    def publish(self) -> DataFrame:
        """Make the saved tables the current ones, staging tables aside; returns their names and row counts."""
        counts = [self.load(name, layer).agg(rows.cast("long").alias("row_count"))
                  .select(F.lit(name).alias("table_name"), F.lit(self.path(name, layer)).alias("path"), "row_count")
                  for (layer, name), rows in self._rows.items() if layer != "staging"]
        records = self.records or Records(self.spark)
        return records.add(reduce(DataFrame.unionByName, counts)).select("table_name", "row_count")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once and read back, for steps that need it more than once."""
    return TableStore(df.sparkSession, new_run_dir(df.sparkSession, purpose)).save(df, "rows", "staging")


class SegmentedTable:
    """A month-partitioned table refreshed incrementally, with a watermark committed alongside.

    Data lives in segments, `segments/seg=s<n>/date_id=<yyyyMM>/`; a refresh writes one new segment
    holding only the months it touched. A commit record, `commits/commit=<n>/`, maps every month to
    the segment holding its current rows and stores the watermark. The record is written last, so
    a run stopped before it leaves the previous state (months and watermark) in force, and the next
    run redoes the work; untouched months are never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "date_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def last_commit(self) -> int | None:
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("commit")).first()[0]

    def state(self) -> tuple[DataFrame | None, object]:
        """(month -> segment map of the last commit, watermark) or (None, None) before the first commit."""
        n = self.last_commit()
        if n is None:
            return None, None
        m = self._commits().where(F.col("commit") == n)
        mapping = m.where(F.col(self.key).isNotNull()).select(F.col(self.key).cast("long").alias(self.key), "seg")
        return mapping, m.agg(F.max("watermark")).first()[0]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The current rows: each month read from the segment its last commit names.

        With the rows' schema given, a table without any rows yet can be read too.
        """
        mapping, _ = self.state()
        if mapping is None:
            raise ValueError(f"no committed state under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(StructType([*schema.fields, StructField("seg", StringType())]))
        data = reader.parquet(f"{self.root}/segments")
        data = data.withColumn(self.key, F.col(self.key).cast("long"))
        cols = [c for c in data.columns if c not in ("seg",)]
        return data.join(mapping, [self.key, "seg"], "left_semi").select(*cols)

    def commit(self, rows: DataFrame, watermark, months: DataFrame | None = None) -> None:
        """Write `rows` (whole months) as a new segment, then commit it with the new watermark.

        `months` lists the months this segment replaces (default: the months present in `rows`); a
        listed month without rows becomes empty. Every attempt writes a segment of its own name, so what
        a stopped run left behind is neither read nor in the way.
        """
        last = self.last_commit()
        n = 0 if last is None else last + 1
        seg = f"s{n:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/segments/seg={seg}"
        # rebalancing by month gathers small months into few files and splits a busy one over several tasks
        rows.hint("rebalance", self.key).write.partitionBy(self.key).parquet(path)
        if months is None:
            months = self.spark.read.schema(rows.schema).parquet(path).select(self.key)
        touched = months.select(F.col(self.key).cast("long").alias(self.key)).distinct()
        new_map = touched.withColumn("seg", F.lit(seg))
        old_map, _ = self.state()
        if old_map is not None:
            new_map = old_map.join(touched, self.key, "left_anti").unionByName(new_map)
        # a row without a month keeps the watermark when there are no months; one file makes the commit whole or absent
        mark = self.spark.range(1).select(F.lit(None).cast("long").alias(self.key), F.lit(None).cast("string").alias("seg"))
        record = new_map.unionByName(mark).withColumn("watermark", F.lit(watermark).cast("timestamp"))
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits/commit={n}")

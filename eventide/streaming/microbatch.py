"""Stream inputs, sinks and a micro-batch runner with versioned state tables.

Ordered and stateful jobs run their batch operators once per micro-batch in
``foreachBatch``.  The state a job carries between batches is a table written
under ``root/state/<name>/v=<batch>``; a batch reads the latest version below
its own id, so a replayed batch sees exactly the state it saw the first time.
A batch's output goes to ``root/out/<name>/batch=<batch>`` with overwrite, so
a replay replaces its own rows instead of adding to them.  Every state and
output is a written table, which also cuts the lineage between batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import fresh_dir
from eventide.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, table: str, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Parquet files of input table ``table`` arriving in ``data_dir``, as a stream.

    The table's declared schema is used; nothing is inferred.  By default
    ``<table>.parquet`` is read, a file or a folder of part files; ``glob``
    picks other file names in ``data_dir``, and ``max_files`` bounds each
    micro-batch.  Files are taken in order of modification time.
    """
    r = spark.readStream.schema(SCHEMAS[table])
    path, fs = _fs(spark, f"{data_dir}/{table}.parquet")
    if glob is None and fs.exists(path) and fs.getFileStatus(path).isDirectory():
        data_dir = f"{data_dir}/{table}.parquet"
    else:
        r = r.option("pathGlobFilter", glob or f"{table}.parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(data_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Store:
    """Checkpoint, state tables and outputs of one streaming query, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = {}

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _numbered(self, folder: str, prefix: str) -> list[int]:
        p, fs = _fs(self.spark, folder)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if leaf.startswith(prefix) and leaf[len(prefix):].isdigit():
                if not st.isDirectory() or fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(leaf[len(prefix):]))
        return sorted(out)

    def last_batch(self) -> int | None:
        """Id of the last committed micro-batch, or None before the first."""
        done = self._numbered(f"{self.checkpoint}/commits", "")
        return done[-1] if done else None

    def read_state(self, name: str, before: int | None = None) -> DataFrame | None:
        """State after the latest batch below ``before`` (any batch when None)."""
        vs = [v for v in self._numbered(f"{self.root}/state/{name}", "v=")
              if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.root}/state/{name}/v={vs[-1]}")

    def write_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write the state left after ``batch_id``; drop this run's older versions.

        A replay of a batch reads the latest version below it, so the two
        newest versions are kept.  Only versions written by this store in
        this run are removed.
        """
        df.write.mode("overwrite").parquet(f"{self.root}/state/{name}/v={batch_id}")
        mine = self._written.setdefault(name, [])
        if batch_id not in mine:
            mine.append(batch_id)
        mine.sort()
        while len(mine) > 2:
            old = mine.pop(0)
            p, fs = _fs(self.spark, f"{self.root}/state/{name}/v={old}")
            fs.delete(p, True)

    def write_output(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/out/{name}/batch={batch_id}")

    def write_flush(self, name: str, df: DataFrame) -> None:
        """Output emitted at end of input, tagged with the last committed batch."""
        tag = self.last_batch()
        df.write.mode("overwrite").parquet(
            f"{self.root}/flush/{name}/after={-1 if tag is None else tag}")

    def outputs(self, name: str, schema: T.StructType, only: set[int] | None = None) -> DataFrame:
        """Every row emitted under ``name`` (by the batches ``only``), with column ``batch`` (bigint)."""
        batches = [b for b in self._numbered(f"{self.root}/out/{name}", "batch=") if only is None or b in only]
        if not batches:
            return self.spark.createDataFrame(
                [], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
        paths = [f"{self.root}/out/{name}/batch={b}" for b in batches]
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/out/{name}")
                .parquet(*paths).withColumn("batch", F.col("batch").cast("bigint"))
                .select(*schema.fieldNames(), "batch"))

    def flushed(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of the end-of-input flush made after the last committed batch."""
        tag = self.last_batch()
        path = f"{self.root}/flush/{name}/after={-1 if tag is None else tag}"
        p, fs = _fs(self.spark, path)
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def emitted(self, name: str, schema: T.StructType, flush: bool = False) -> DataFrame:
        """All rows emitted by batches (and the current flush when ``flush``)."""
        out = self.outputs(name, schema).drop("batch")
        return out.unionByName(self.flushed(name, schema)) if flush else out

    def latest(self, name: str, schema: T.StructType, key: list[str]) -> DataFrame:
        """For each key, the row emitted by the latest batch that emitted it."""
        out = self.outputs(name, schema)
        w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
        return (out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                   .select(*schema.fieldNames()))


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int, Store], None],
                store: Store) -> None:
    """Run ``step`` on every micro-batch of everything available now, then stop.

    Progress is kept in the store's checkpoint, so a later call continues with
    the input that arrived since.
    """
    q = (stream.writeStream
         .foreachBatch(lambda df, batch_id: step(df, batch_id, store))
         .option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def run_to_folder(df: DataFrame, root: str, mode: str = "append") -> str:
    """Write a stream to a parquet folder through Spark's exactly-once file sink."""
    out = f"{root.rstrip('/')}/out"
    q = (df.writeStream.format("parquet").outputMode(mode)
         .option("path", out)
         .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return out


def store_for(spark: SparkSession, name: str, root: str | None) -> Store:
    """The store of a query run: ``root`` to continue an earlier run, else a new folder."""
    return Store(spark, root or fresh_dir(spark, name))

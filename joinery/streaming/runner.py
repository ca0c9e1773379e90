"""Plumbing shared by the streaming jobs.

Every stream keeps its progress (and any state store) in a checkpoint folder and writes its
output through ``foreachBatch`` into one folder per micro-batch id.  A micro-batch that is run
again after a failure overwrites its own folder, so output is written exactly once per batch;
readers take, per key, the row from the newest batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery import schema
from joinery.session import new_output_dir


#: Without batches that have no data, a stream with timers ends once it has caught up.
KEYED_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamFolders:
    """Where one stream keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamFolders":
        return cls(new_output_dir(spark, name))


def table_stream(spark: SparkSession, folder: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream of Parquet files with its declared schema.

    ``folder`` holds the table either as ``<table>.parquet`` files next to other tables or as
    part files of its own folder ``<folder>/<table>``.
    """
    reader = spark.readStream.schema(schema.struct(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None):
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def run_until_caught_up(stream: DataFrame, folders: StreamFolders, handler,
                        output_mode: str = "append", name: str = "main", keyed: bool = False) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop.

    Restarting with the same folders resumes after the last committed batch.  ``keyed`` streams hold state
    of their own per key, which only the RocksDB store can keep.
    """
    conf = stream.sparkSession.conf
    usual = {name: conf.get(name) for name in KEYED_STATE}
    for name, value in KEYED_STATE.items() if keyed else ():
        conf.set(name, value)
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
                 .option("checkpointLocation", f"{folders.checkpoint}/{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in usual.items():
            conf.set(name, value)


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All batch folders under path, with their ``batch`` number (empty when none yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], f"{ddl}, batch int")


def batch_stream(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """What another stream writes to ``path`` batch by batch, read as a stream (also before it has written anything)."""
    if not read_batches(spark, path, ddl).inputFiles():
        write_batch(spark.createDataFrame([], ddl), path, -1)
    return spark.readStream.schema(ddl).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch for each key."""
    newest = df.groupBy(*keys).agg(F.max("batch").alias("_newest"))
    return (df.join(newest, keys).filter(F.col("batch") == F.col("_newest"))
            .drop("_newest", "batch"))


def rows_of_latest_batch(rows: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows recomputed for a key by the newest batch that touched it (possibly none)."""
    newest = touched.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(newest, keys + ["batch"], "inner").drop("batch")


__all__ = ["StreamFolders", "table_stream", "write_batch", "run_until_caught_up",
           "read_batches", "batch_stream", "latest_per_key", "rows_of_latest_batch"]

"""Stream sources and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridiron.sources.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or single file) as a stream of its Parquet files.

    The path is given as a glob matching exactly ``<root>/<name>.parquet``,
    which the file source accepts whether it is one file or a folder of part
    files; new files arriving there are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def batch_partition_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to ``<path>/batch=<id>``.

    A replayed batch overwrites its own folder, so the sink is idempotent: a
    restart after a failure between writing and committing a batch neither
    loses nor duplicates rows.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """From update-mode batch folders, each key's row of the latest batch."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed everything, re-raising failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err

"""Exactly-once writing of micro-batches, without running state.

Each micro-batch is reduced to partial aggregates that can be added up in any
order, and stored under its own ``batch_id=N`` folder with overwrite: a batch
replayed after a failure replaces its first attempt instead of adding to it.
Readers combine the batches. Nothing is kept in a state store, so a late row
costs no more than any other, and history does not slow a stream down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Write = Callable[[DataFrame, int], None]


def batch_writer(target: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Write:
    """A ``foreachBatch`` function writing each micro-batch, reduced, to ``target/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """What all micro-batches left at ``target``."""
    return spark.read.parquet(target).drop("batch_id")


def run_available(stream: DataFrame, write: Write, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(write)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def file_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, a bounded number per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def compact(spark: SparkSession, target: str, combine: Callable[[DataFrame], DataFrame], dest: str) -> DataFrame:
    """Write all batches, combined, as the first batch of a new table ``dest``, and return it.

    A table gains one folder per micro-batch; compacting it now and then keeps
    reading short. Later batches go on under their own numbers.
    """
    last = spark.read.parquet(target).agg(F.max("batch_id")).first()[0]
    combine(read_batches(spark, target)).write.mode("errorifexists").parquet(f"{dest}/batch_id={last}")
    return read_batches(spark, dest)

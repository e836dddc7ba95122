"""Streaming jobs over arriving fare and segment files.

No job keeps running state or a watermark: late rows count in their own period
like any other. Each ``run_*`` processes everything that has arrived and stops;
running it again later continues from the checkpoint without losing or
double-counting rows. A micro-batch takes ``files_per_batch`` files, so that a
cluster can read several at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.plans.products import KEY, product_counts, products_from_counts
from skyfare.plans.quality import latest_per_grain
from skyfare.plans.storage import path_exists
from skyfare.plans.store import replace_periods
from skyfare.session import stored
from skyfare.streaming.changelog import batch_writer, file_stream, read_batches, run_available

#: Target tables of upserts are stored, and rewritten, by month.
MONTH = ["year", "month"]


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return f"{work_dir}/{name}/table", f"{work_dir}/{name}/checkpoint"


def combined_counts(counts: DataFrame) -> DataFrame:
    """Product counts of several batches, added up."""
    return (counts.groupBy(*KEY, "n_connections", "measure", "value")
            .agg(F.sum("n").alias("n"), F.sum("passengers").alias("passengers")))


def run_fare_products(spark: SparkSession, source_dir: str, schema, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Bring the product table up to date with every fare file in ``source_dir``.

    Each micro-batch leaves its product counts; products follow from all of them
    exactly as from one batch job.
    """
    table, checkpoint = _paths(work_dir, "fare_products")
    run_available(file_stream(spark, source_dir, schema, files_per_batch), batch_writer(table, product_counts), checkpoint)
    products = products_from_counts(read_batches(spark, table))
    products.write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{work_dir}/fare_products/products")
    return products


def run_segment_upsert(spark: SparkSession, source_dir: str, schema, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Merge arriving segment submissions into a table that holds each segment's latest one.

    A micro-batch rewrites the months it touches. The latest submission is the
    same whatever the batch boundaries, and merging rows again changes nothing.
    """
    table, checkpoint = _paths(work_dir, "segment_upsert")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = latest_per_grain(batch)
        if path_exists(session, table):
            months = F.broadcast(new.select(*MONTH).distinct())
            old = session.read.schema(schema).parquet(table).select(*new.columns).join(months, MONTH, "left_semi")
            new = latest_per_grain(old.select(*new.columns).unionByName(new))
        # Merged aside first, as the months read are those replaced.
        replace_periods(stored(new, "segment-upsert"), table, MONTH)

    run_available(file_stream(spark, source_dir, schema, files_per_batch), merge, checkpoint)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def run_load_monitor(spark: SparkSession, source_dir: str, schema, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per arriving source file: rows, distinct periods and first and last load times."""
    table, checkpoint = _paths(work_dir, "load_monitor")
    key = ["source_file", "year", "quarter"]
    seen = lambda batch: batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"),
                                                 F.max("loaded_at").alias("last"))
    run_available(file_stream(spark, source_dir, schema, files_per_batch), batch_writer(table, seen), checkpoint)
    return (read_batches(spark, table).groupBy("source_file")
            .agg(F.sum("n").alias("n_rows"), F.countDistinct("year", "quarter").alias("n_periods"),
                 F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at")))

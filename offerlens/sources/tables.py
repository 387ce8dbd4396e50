"""Reading the service's tables.

Each table is one Parquet dataset named after it under a data folder.  Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("categories", "books", "category_books", "offer_summaries", "offer_lines", "search_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` split round-robin over the cluster's cores when its scan has
    fewer splits than that (a table stored as one unsplittable file), so the
    per-row work after it does not run in one task.  A large table already
    has many splits and is left alone, so this adds no shuffle at scale.
    Row filters still run in the scan, below the split."""
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``, spread over the cores."""
    return spread(spark.read.parquet(table_path(data_dir, name)))

"""Stored tables that change in part, on plain Parquet.

A table's folder holds ``data``, where every write adds a folder of its own, and
``log``, where every write ends with one small file that names the data folders
the table now consists of.  Readers follow the newest log file.  So a partition
can be replaced or disappear, all changes of a write appear at once, and a write
that dies midway changes nothing.  Old data stays until it is expired by age.

One job at a time may write to a table; readers need no such care.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.operators.pick import first_per_key
from offerlens.session import materialize

BUCKET = "_bucket"


def _folder(spark: SparkSession, path: str):
    """The file system of ``path``, as Spark reaches it, and the folder there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system and folder it stands for."""
    fs, folder = _folder(spark, path)
    return fs.makeQualified(folder).toString()


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _folder(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def _partitions(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders below ``path``, such as ``store=a/crawl_date=2026-09-01``."""
    if not depth:
        return [""]
    return [f"{name}/{rest}".rstrip("/") for name in _names(spark, path) if "=" in name
            for rest in _partitions(spark, f"{path}/{name}", depth - 1)]


def _log(spark: SparkSession, path: str) -> dict | None:
    """What the newest log file says."""
    versions = sorted(n for n in _names(spark, f"{path}/log") if n.endswith(".json") and not n.startswith((".", "_")))
    if not versions:
        return None
    return json.loads(spark.read.text(f"{path}/log/{versions[-1]}", wholetext=True).first()[0])


def _commit(spark: SparkSession, path: str, log: dict) -> None:
    """Make ``log`` the newest log file in one step."""
    fs, folder = _folder(spark, f"{path}/log")
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    name = f"{log['version']:012d}.json"
    draft, final = of(folder, f"_{name}-{uuid.uuid4().hex}"), of(folder, name)
    out = fs.create(draft)
    out.write(bytearray(json.dumps(log).encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has written to {path} meanwhile")


def _read(spark: SparkSession, path: str, log: dict, partitions: Iterable[str] | None = None) -> DataFrame:
    """The table as ``log`` has it, or only those of its ``partitions``."""
    schema = StructType.fromJson(log["schema"])
    live = log["live"] if partitions is None else {p: log["live"][p] for p in partitions if p in log["live"]}
    if not live:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/data/{write}/{p}".rstrip("/") for p, write in live.items()]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written yet."""
    log = _log(spark, path)
    return None if log is None else _read(spark, path, log).drop(BUCKET)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the last batch that the table took in."""
    log = _log(spark, path)
    return None if log is None else log["batch"]


def _write(
    spark: SparkSession, path: str, rows: DataFrame, by: Sequence[str], log: dict | None, gone: Iterable[str] | None,
    batch_id: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Write ``rows`` in place of the partitions ``gone`` (None: of the whole
    table) and return the table."""
    write = f"write={uuid.uuid4().hex}"
    # Rebalancing splits large partitions over tasks and joins small ones.
    writer = (rows.hint("rebalance", *by) if by else rows).write
    (writer.partitionBy(*by) if by else writer).parquet(f"{path}/data/{write}")
    kept = {} if log is None or gone is None else {p: w for p, w in log["live"].items() if p not in set(gone)}
    log = {
        "version": log["version"] + 1 if log else 0,
        "batch": batch_id if batch_id is not None else (log["batch"] + 1 if log else 0),
        "buckets": buckets,
        "schema": json.loads(rows.schema.json()),
        "live": kept | {p: write for p in _partitions(spark, f"{path}/data/{write}", len(by))},
    }
    _commit(spark, path, log)
    return _read(spark, path, log).drop(BUCKET)


def replace_table(path: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Make ``rows`` the whole content of the table, partitioned ``by``, and return it."""
    spark = rows.sparkSession
    return _write(spark, path, rows, by, _log(spark, path), None)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality in all ``columns``, nulls being equal to each other."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def replace_rows(
    path: str, rows: DataFrame, changed: DataFrame, keys: Sequence[str], by: Sequence[str] = (), buckets: int = 16,
    batch_id: int | None = None,
) -> DataFrame:
    """Drop the stored rows whose ``keys`` occur in ``changed``, add ``rows`` and
    return the table.

    Only the partitions of the changed keys are written anew.  ``by`` names the
    partition columns, which ``changed`` must have too and which must follow from
    the keys; without them, rows are dealt by their keys to ``buckets``, a number
    that the table keeps from its first write."""
    spark, log = rows.sparkSession, _log(rows.sparkSession, path)
    changed = changed.select(*dict.fromkeys([*keys, *by])).distinct()
    if not by:
        buckets = log["buckets"] if log else buckets
        rows, changed = (d.withColumn(BUCKET, _bucket(keys, buckets)) for d in (rows, changed))
        by = [BUCKET]
    if log is None:
        return _write(spark, path, rows, by, log, [], batch_id, buckets)
    # One row per partition, written by Spark itself, so the folder names are those of the data.
    touched = f"{path}/changed/{uuid.uuid4().hex}"
    changed = materialize(changed, "changed_keys")
    changed.select(*by).distinct().coalesce(1).withColumn("_", F.lit(1)).write.partitionBy(*by).parquet(touched)
    gone = _partitions(spark, touched, len(by))
    stored = _read(spark, path, log, gone)
    kept = stored.join(changed, _same(stored, changed, [*keys, *by]), "left_anti")
    return _write(spark, path, rows.unionByName(kept), by, log, gone, batch_id, buckets)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Callable[[], Sequence[Column]],
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    batch_id: int | None = None,
    new_wins: bool = False,
    buckets: int = 16,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the table.

    Per key the row lowest in ``order()`` wins among the stored row and the
    batch's rows; columns in ``combine`` are instead aggregated over all of
    them (for example a running count).  With ``batch_id``, a batch not newer
    than the last merged one is skipped.  With ``new_wins``, a key's stored row
    gives way to the batch's whatever the order.

    Keys are dealt to ``buckets``, a number that the table keeps from its first
    merge, and only the buckets of the batch's keys are written anew.
    """
    log = _log(spark, path)
    if batch_id is not None and log and batch_id <= log["batch"]:
        return _read(spark, path, log).drop(BUCKET)
    combine = dict(combine or {})
    values = [c for c in batch.columns if c not in keys and c not in combine]

    def merge(rows: DataFrame, first: Sequence[Column] = ()) -> DataFrame:
        extra = [fn(c).alias(c) for c, fn in combine.items()]
        return first_per_key(rows, keys, values, order=[*first, *order()], extra_aggs=extra).select(*batch.columns)

    buckets = log["buckets"] if log else buckets
    put = lambda rows: rows.withColumn(BUCKET, _bucket(keys, buckets))
    fresh = merge(batch)
    if log is None:
        return _write(spark, path, put(fresh), [BUCKET], log, [], batch_id, buckets)
    fresh = materialize(fresh, "merged_batch")
    gone = [f"{BUCKET}={r[0]}" for r in fresh.select(_bucket(keys, buckets)).distinct().collect()]
    stored = _read(spark, path, log, gone).select(*batch.columns, F.lit(1).alias("_stored"))
    both = fresh.withColumn("_stored", F.lit(0)).unionByName(stored)
    return _write(spark, path, put(merge(both, [F.col("_stored")] if new_wins else [])), [BUCKET], log, gone, batch_id, buckets)

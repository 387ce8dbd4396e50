"""Session helpers: a local session for command-line use and the shared folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own; a cluster session without it is an error, because a
machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders made for local sessions that had no spark.checkpoint.dir, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def local_session(app_name: str = "offerlens", cores: str = "*") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context); a local session without either gets a new temporary
    folder, which is then also set as the checkpoint folder.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="offerlens-")
        sc.setCheckpointDir(_LOCAL_FOLDERS[app])
    return _LOCAL_FOLDERS[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder in the shared folder and read
    it back: a lineage cut that survives the loss of any executor.

    A small result may land in few files (adaptive execution merges small
    shuffle partitions); it is read back spread over the cores, so work that
    fans out from it (n-gram explosion) does not run in one task."""
    from offerlens.sources.tables import spread

    spark = df.sparkSession
    target = run_folder(spark, name)
    df.write.parquet(target)
    return spread(spark.read.parquet(target))


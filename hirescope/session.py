"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for correctness or plan shape at any scale.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Text work costs far more CPU per shuffled byte than the byte-size
    # target assumes: let a small shuffle of texts keep several partitions
    # instead of being merged into one or two (large shuffles are unaffected).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landed responses repeat keys; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

# Deletes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build(master: str = "local[*]", app: str = "hirescope", shuffle_partitions: int = 8,
          extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests).

    On a cluster, pass ``master`` and size ``shuffle_partitions`` to the data.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        # One JVM holds every task; response bodies make wide scan batches.
        conf["spark.driver.memory"] = "8g"
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session that names none uses the folder already set on the Spark
    context, or else a fresh one under the system temporary directory. On a
    cluster the setting is required: executors cannot read each other's disks.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirescope-ckpt-"))
    return sc.getCheckpointDir()


# What this process has put under the checkpoint folder, for clean_up().
_made_folders: list[str] = []
_made_tables: list[str] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A location for a job's own intermediate tables, under the checkpoint folder.

    No two calls return the same one, whatever file system it is on.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _made_folders.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the checkpoint folder and read back.

    Cuts the lineage: later steps reread files that every executor shares, so
    a lost executor never repeats the work before this point. The shuffle
    files of the write are deleted as soon as it has ended.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(name: str) -> None:
    """Note a catalog table made for intermediate rows, for clean_up()."""
    _made_tables.append(name)


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """A list that holds, after the block, the folders that :func:`work_dir` has given out in it."""
    made, before = [], set(_made_folders)
    yield made
    made.extend(f for f in _made_folders if f not in before)


def clean_up(spark: SparkSession, folders: list[str] | None = None) -> None:
    """Drop the intermediate tables and folders that this process has made, or only some ``folders`` of them.

    DataFrames that still read them stop working, so call it when their
    results have been written.
    """
    while folders is None and _made_tables:
        spark.sql(f"DROP TABLE IF EXISTS {_made_tables.pop()}")
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for name in [f for f in _made_folders if folders is None or f in folders]:
        path = jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(conf).delete(path, True)
        _made_folders.remove(name)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps whose result is stored.

    It does so when the driver's JVM collects the objects that stand for them,
    which can take long while memory is free. Listeners may still hold a query
    that has only just ended, hence the second try.
    """
    gc.collect()
    for wait in (0.5, 1.5):
        time.sleep(wait)
        spark._jvm.System.gc()

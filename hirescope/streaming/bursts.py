"""Hiring bursts, kept current while postings are being stored.

Each micro-batch adds its postings' first loads to a log, in a partition of its
own that a replay overwrites. Companies are dealt to buckets, and the bursts of
those buckets that a batch touches are found anew from the log. The log only
keeps the earliest load of a posting in a batch, and taking the earliest of all
gives the same result in whatever order or however often rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.flow import hiring_bursts, openings
from hirescope.sources import tables

BUCKETS = 64
_LOG = "company string, job_id string, opened_at timestamp, bucket int, batch long"
_BURSTS = "company string, started_at timestamp, ended_at timestamp, jobs long, bucket int"


def _replace(df: DataFrame, path: str, *by: str) -> None:
    (df.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def stream_hiring_bursts(spark: SparkSession, source: str, folder: str, gap_days: int = 3, min_jobs: int = 3,
                         files_per_batch: int = 100) -> DataFrame:
    """Reads all new posting files of ``source`` and returns the bursts stored under ``folder``.

    A ``source`` with a wildcard can match single files as well as folders.

    ``folder`` also holds the log and the stream's checkpoint, so the next call
    goes on where this one ended.
    """
    log, bursts = f"{folder}/openings", f"{folder}/bursts"
    bucket = F.pmod(F.xxhash64("company"), F.lit(BUCKETS)).cast("int")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _replace(openings(batch).withColumns({"bucket": bucket, "batch": F.lit(batch_id).cast("long")}), log, "bucket", "batch")
        stored = spark.read.schema(_LOG).parquet(log)
        # At most one number per bucket.
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        first = stored.where(F.col("bucket").isin(touched)).groupBy("company", "job_id").agg(F.min("opened_at").alias("opened_at"))
        # Buckets that have lost their last burst are written too, with a row that readers skip.
        none = spark.createDataFrame([(None, None, None, None, b) for b in touched], _BURSTS)
        _replace(hiring_bursts(first, gap_days, min_jobs).withColumn("bucket", bucket).unionByName(none), bursts, "bucket")

    rows = spark.readStream.schema(tables.RAW_JOBS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (rows.select("company", "job_id", "collected_at").writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    spark.createDataFrame([], _BURSTS).write.mode("append").partitionBy("bucket").parquet(bursts)
    return spark.read.schema(_BURSTS).parquet(bursts).where("company is not null").drop("bucket")

"""How many postings open and close: by board and run, by day, and in bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.fields import utc_day
from hirescope.operators.normalize import board_postings, software_job
from hirescope.sources import payloads as landed

# Days that a load shows its posting as open; open postings are loaded again just after.
OPEN_DAYS = 8


def _event(at: Column, **counts: Column) -> Column:
    """What happens at one run or day; counts that are not given are 0."""
    return F.struct(at.alias("at"), *[counts.get(c, F.lit(0)).alias(c) for c in ("open", "opened", "closed")])


def _summed(events: DataFrame, by: list[str]) -> DataFrame:
    return events.groupBy(*by, F.col("e.at").alias("at")).agg(*[F.sum(f"e.{c}").alias(c) for c in ("open", "opened", "closed")])


def board_hiring_flow(payloads: DataFrame) -> DataFrame:
    """``(source, board_token, run_date, open_jobs, opened, closed)`` for every run with a good response.

    A board's open jobs are the software postings of that run. They are
    compared with the board's previous good run, however long ago, so a failed
    or missing fetch closes nothing. The first run has null for both changes.
    Each job finds its own changes from the runs that list it; no set of jobs
    is gathered.
    """
    board = ["source", "board_token"]
    boards = payloads.where(F.col("source").isin(landed.BOARD_SOURCES))
    good = landed.classify_payloads(boards).where("reason is null")
    fetches = good.select("payload_seq", *board, "run_date")
    runs = fetches.select(*board, "run_date").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy(*board).orderBy("run_date")))
    listed = (board_postings(landed.board_job_elements(boards, software_job())).select("payload_seq", "job_id").where("job_id is not null")
              .join(fetches, "payload_seq").select(*board, "run_date", "job_id").distinct().join(runs, [*board, "run_date"]))
    job = Window.partitionBy(*board, "job_id").orderBy("n")
    near = listed.select(*board, "n", F.coalesce(F.lag("n").over(job) < F.col("n") - 1, F.lit(True)).alias("opens"),
                         F.coalesce(F.lead("n").over(job) > F.col("n") + 1, F.lit(True)).alias("closes"))
    # A job counts as opened in its run, and as closed in the board's next one.
    counted = _summed(near.select(*board, F.explode(F.array(
        _event(F.col("n"), open=F.lit(1), opened=F.col("opens").cast("int")),
        _event(F.col("n") + 1, closed=F.col("closes").cast("int")))).alias("e")), board).withColumnRenamed("at", "n")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return runs.join(counted, [*board, "n"], "left").select(
        *board, "run_date", count("open").alias("open_jobs"), *[F.when(F.col("n") > 1, count(c)).alias(c) for c in ("opened", "closed")])


def open_postings_by_day(postings: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """``(source, day, open_jobs, opened, closed)`` for every day from a source's first load to the latest of all.

    A load shows its posting as open for ``open_days`` days from then on. Each
    posting gives one row where a stretch of such days begins and one where it
    ends, and the counts are running sums of those: no row is made per posting
    and day.
    """
    loads = postings.select("source", "job_id", F.unix_date(utc_day(F.col("collected_at"))).alias("day")).distinct()
    job = Window.partitionBy("source", "job_id").orderBy("day")
    gap = F.lit(open_days)
    ends = loads.select("source", "day", F.coalesce(F.col("day") - F.lag("day").over(job) > gap, F.lit(True)).alias("opens"),
                        F.coalesce(F.lead("day").over(job) - F.col("day") > gap, F.lit(True)).alias("closes"))
    changes = _summed(ends.where("opens or closes").select("source", F.explode(F.array(
        _event(F.col("day"), opened=F.col("opens").cast("int")),
        _event(F.col("day") + gap, closed=F.col("closes").cast("int")))).alias("e")), ["source"]).withColumnRenamed("at", "day")
    latest = loads.agg(F.max("day").alias("latest"))
    days = (loads.groupBy("source").agg(F.min("day").alias("first")).join(latest)
            .select("source", F.explode(F.sequence("first", "latest")).alias("day")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    upto = Window.partitionBy("source").orderBy("day")
    return (days.join(changes, ["source", "day"], "left")
            .select("source", F.date_from_unix_date("day").alias("day"), count("opened").alias("opened"), count("closed").alias("closed"))
            .select("source", "day", F.sum(F.col("opened") - F.col("closed")).over(upto).alias("open_jobs"), "opened", "closed"))


def openings(postings: DataFrame) -> DataFrame:
    """``(company, job_id, opened_at)``: the first load of each posting of a company."""
    return postings.groupBy("company", "job_id").agg(F.min("collected_at").alias("opened_at"))


def hiring_bursts(opened: DataFrame, gap_days: int = 3, min_jobs: int = 3) -> DataFrame:
    """``(company, started_at, ended_at, jobs)``: longest series of openings at most ``gap_days`` apart.

    Openings within one stretch of that length always belong together. They are
    added up first, so a company has one row per stretch however many postings
    it opens, and only those rows are put in order.
    """
    gap = gap_days * 86_400_000_000
    at = F.unix_micros("opened_at")
    parts = (opened.groupBy("company", F.floor(at / F.lit(gap)).alias("part"))
             .agg(F.min(at).alias("a"), F.max(at).alias("b"), F.count("*").alias("jobs")))
    order = Window.partitionBy("company").orderBy("part")
    parts = parts.withColumn("new", F.coalesce(F.col("a") - F.lag("b").over(order) > gap, F.lit(True)).cast("int"))
    bursts = (parts.withColumn("burst", F.sum("new").over(order)).groupBy("company", "burst")
              .agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("jobs").alias("jobs")))
    return bursts.where(F.col("jobs") >= min_jobs).select(
        "company", F.timestamp_micros("a").alias("started_at"), F.timestamp_micros("b").alias("ended_at"), "jobs")

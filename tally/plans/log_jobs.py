"""Access-log jobs over the `access_lines` table.

Each public function takes the session and the folder holding the input
tables and returns a DataFrame.  Functions named ``*_job`` also write their
outputs under `out_dir` (a fresh folder under the session's shared
``spark.checkpoint.dir`` when omitted) and return the rows read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.logs import (address, address_prefix, delay_band, field, ip_bucket, month_bucket,
                                  strip_trailing_cr, written_instant)
from tally.operators import logs as L
from tally.operators.breaks import level_breaks
from tally.operators.ranges import narrowest_range
from tally.operators.ranking import top_k
from tally.session import new_job_dir
from tally.sources.sinks import read_buckets, write_buckets, write_report
from tally.sources.tables import read_table

log = logging.getLogger(__name__)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `access_lines` table."""
    return read_table(spark, data_dir, "access_lines")


def _text():
    return strip_trailing_cr(F.col("line"))


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line id: line, ip, ts_text, user_name, ip_prefix, month."""
    rows = access_log(spark, data_dir).select("line_id", "line").distinct()
    return L.parse_lines(rows, keep=("line_id",))


def distinct_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-empty line text once."""
    return L.distinct_lines(access_log(spark, data_dir))


def ip_month_bucket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip_bucket, month_bucket, lines): distinct line texts per pair of buckets."""
    lines = L.distinct_lines(access_log(spark, data_dir))
    keyed = lines.select(ip_bucket(address_prefix(address("line"))).alias("ip_bucket"),
                         month_bucket(field("line", 2)).alias("month_bucket"))
    return keyed.groupBy("ip_bucket", "month_bucket").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line, entries): texts written under two or more line ids."""
    return L.repeated_texts(access_log(spark, data_dir))


def reshipped_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, copies) for line ids delivered more than once."""
    return L.reshipped_rows(access_log(spark, data_dir))


def lines_per_user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_name, lines): distinct line ids per user name (field 3, as written)."""
    counts = L.entries_per(access_log(spark, data_dir), {"user_name": field(_text(), 3)})
    return counts.where(F.col("user_name").isNotNull())


def top_ip_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, ip, lines): the k addresses with the most entries."""
    counts = L.entries_per(access_log(spark, data_dir), {"ip": address(_text())}).where(F.col("ip") != "")
    return top_k(counts, [F.desc("lines"), F.asc("ip")], k).select("rank", "ip", "lines")


def distinct_users_per_month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, users): distinct user names per written month bucket."""
    text = _text()
    keyed = access_log(spark, data_dir).select(month_bucket(field(text, 2)).alias("bucket"),
                                               field(text, 3).alias("user_name"))
    return keyed.where(F.col("user_name").isNotNull()) \
        .groupBy("bucket").agg(F.count_distinct("user_name").alias("users"))


def first_octet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip_prefix, lines): distinct line ids per address prefix."""
    return L.entries_per(access_log(spark, data_dir), {"ip_prefix": address_prefix(address(_text()))})


def host_month_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_host, bucket, lines): distinct line ids per server and month bucket."""
    return L.entries_per(access_log(spark, data_dir),
                         {"source_host": F.col("source_host"), "bucket": month_bucket(field(_text(), 2))})


def _approx_distinct(column: str, lg_k: int):
    """DataSketches HLL estimate (relative standard error about 1.04 / 2**(lg_k/2)).

    The sketch skips empty strings, so every value gets a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)).cast("double")


def approx_distinct_ips_per_bucket(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """(bucket, ips_est): HLL sketch estimate of distinct addresses per ip bucket."""
    text = _text()
    keyed = access_log(spark, data_dir).where(text != "") \
        .select(ip_bucket(address_prefix(address(text))).alias("bucket"), address(text).alias("ip"))
    return keyed.groupBy("bucket").agg(_approx_distinct("ip", lg_k).alias("ips_est"))


def approx_distinct_users_per_month(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """(bucket, users_est): HLL sketch estimate of distinct user names per month bucket."""
    text = _text()
    keyed = access_log(spark, data_dir).select(month_bucket(field(text, 2)).alias("bucket"),
                                               field(text, 3).alias("user_name"))
    return keyed.where(F.col("user_name").isNotNull()) \
        .groupBy("bucket").agg(_approx_distinct("user_name", lg_k).alias("users_est"))


def arrival_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_host, band, lines): how late the collector received each server's lines.

    The written time (local time with offset) is turned into an instant and
    compared with received_at: bands 'early', 'under_1h', '1h_to_72h',
    'over_72h', or 'unparsed' for lines without a canonical time.  Sizes the
    lateness a streaming consumer of the log must tolerate.
    """
    text = _text()
    keyed = access_log(spark, data_dir).select(
        "source_host", "line_id",
        delay_band(written_instant(field(text, 2)), F.col("received_at")).alias("band"))
    return keyed.groupBy("source_host", "band").agg(F.count_distinct("line_id").alias("lines"))


def user_session_job(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """(user_name, started_at, ended_at, entries, addresses): visits, which end after `gap_minutes` without an entry.

    Entries in one slot of that length always belong to one visit.  So they are
    summed per slot first, and the ordered pass over a user sees one row per
    slot, however many entries the user has.
    """
    text, gap = _text(), 60 * gap_minutes
    entries = access_log(spark, data_dir).select(
        "line_id", field(text, 3).alias("user_name"), written_instant(field(text, 2)).alias("at"), address(text).alias("ip")) \
        .where("user_name <> '' and at is not null").distinct()
    slot = F.floor(F.unix_seconds("at") / gap).alias("slot")
    parts = entries.groupBy("user_name", slot, "ip").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("entries"))
    slots = parts.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_name").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_time))
    visits = slots.withColumn("opens", F.when(pause.isNull() | (pause > gap), F.col("slot"))) \
        .select("user_name", "slot", F.last("opens", ignorenulls=True).over(by_time).alias("visit"))
    return parts.join(visits, ["user_name", "slot"]).groupBy("user_name", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("entries").alias("entries"),
        F.count_distinct("ip").alias("addresses")).drop("visit")


def traffic_break_job(spark: SparkSession, data_dir: str, penalty: float = 30.0) -> DataFrame:
    """(source_host, broke_at, level_before, level_after): hours at which a server's traffic lastingly changed its level."""
    hourly = access_log(spark, data_dir).groupBy("source_host", F.date_trunc("hour", "received_at").alias("hour")) \
        .agg(F.count_distinct("line_id").alias("entries"))
    return level_breaks(hourly, "source_host", "hour", "entries", penalty)


# ---------------------------------------------------------------- jobs writing outputs

def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_job_dir(spark, name)


def ip_prefix_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        distinct: bool = True) -> DataFrame:
    """Write distinct log lines into seven address-range outputs, each sorted by line.

    ``distinct=False`` keeps repeated lines (each non-empty row is written).
    """
    out = _out(spark, out_dir, "ip_prefix_split")
    lines = L.with_ip_bucket(L.distinct_lines(access_log(spark, data_dir), distinct=distinct))
    write_buckets(lines, f"{out}/output", "bucket", "line")
    return read_buckets(spark, f"{out}/output")


def address_range_split_job(spark: SparkSession, data_dir: str, ranges: DataFrame, out_dir: str | None = None) -> DataFrame:
    """(address_range, line): distinct log lines, written range by range and sorted by line within each.

    ranges: column `address_range`, nested ranges of any length and number.  A
    line goes to the narrowest one that holds its address, NULL if none does.
    """
    out = _out(spark, out_dir, "address_range_split")
    lines = L.distinct_lines(access_log(spark, data_dir)).withColumn("address", address(F.col("line")))
    routed = narrowest_range(lines, ranges).select("address_range", "line")
    routed.repartitionByRange("address_range", "line").sortWithinPartitions("address_range", "line") \
        .write.mode("errorifexists").parquet(f"{out}/output")
    return spark.read.parquet(f"{out}/output")


def month_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    distinct: bool = True, on_error: str = "other") -> DataFrame:
    """Write distinct log lines into thirteen outputs by written month, each sorted.

    Lines with no time field or one under seven characters go to the last
    bucket (or fail the job with ``on_error="raise"``); how many there were is
    reported beside the outputs.  ``distinct=False`` keeps repeated lines.
    """
    out = _out(spark, out_dir, "month_split")
    lines = L.with_month_bucket(L.distinct_lines(access_log(spark, data_dir), distinct=distinct),
                                on_error=on_error)
    short = Observation("short_month")
    write_buckets(lines, f"{out}/output", "bucket", "line",
                  observe=(short, [F.count_if(L.has_short_month(F.col("line"))).alias("lines_without_month")]))
    report = {k: int(v) for k, v in short.get.items()}
    write_report(spark, f"{out}/report", report)
    log.info("month split: %s", report)
    return read_buckets(spark, f"{out}/output")


def malformed_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(line_id, line, problem): write clean and quarantined lines apart; return the quarantine.

    Each distinct line id is written once, under ``status=clean`` or
    ``status=quarantine`` with the first failing shape check.
    """
    out = _out(spark, out_dir, "log_quarantine")
    checked = L.check_lines(access_log(spark, data_dir)).distinct()
    status = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status") \
        .parquet(f"{out}/output")
    back = spark.read.parquet(f"{out}/output")
    return back.where(F.col("status") == "quarantine").select("line_id", "line", "problem")

"""Checks of written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import log_jobs, text_jobs
from tally.session import new_job_dir
from tally.sources.sinks import bucket_manifest


def bucket_output_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(output, bucket, file, rows, first_key, last_key) for every file of the three bucketed outputs.

    Within a bucket, the files in name order must ascend end to end; the
    manifest shows this without reading the outputs again.
    """
    out = out_dir or new_job_dir(spark, "bucket_manifest")
    text_jobs.initial_split_word_count_job(spark, data_dir, f"{out}/initial")
    log_jobs.ip_prefix_split_job(spark, data_dir, f"{out}/address")
    log_jobs.month_split_job(spark, data_dir, f"{out}/month")
    word, line = F.substring_index("value", "\t", 1), F.col("value")
    initial, address, month = (bucket_manifest(spark, f"{out}/{name}/output", key).select(F.lit(name).alias("output"), "*")
                               for name, key in (("initial", word), ("address", line), ("month", line)))
    return initial.unionAll(address).unionAll(month)

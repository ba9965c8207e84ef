"""Text inputs: plain text files and the corpus table cut into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import lines


def text_scan(spark: SparkSession, path: str, with_source: bool = False, folders: str | None = None) -> DataFrame:
    """One row per line of a file, directory or glob: column `line`.

    Lines split at LF, CR and CRLF; blank lines are kept.  With `with_source`,
    `file` names the file each line came from.  `folders` declares columns that
    folder names hold, as in ``year=2014`` (their types are guessed otherwise).
    """
    reader = spark.read if folders is None else spark.read.schema(f"value string, {folders}")
    df = reader.text(path).withColumnRenamed("value", "line")
    if with_source:
        df = df.select("line", F.col("_metadata.file_path").alias("file"))
    return df


def body_lines(blocks: DataFrame, body: str = "body", keep: tuple[str, ...] = ("block_id",)) -> DataFrame:
    """One row per line of each text block: `keep` columns, line_no (1-based), line.

    Bodies split at LF, CRLF and lone CR; a break at the very end adds no line,
    and NULL or empty bodies give no rows.
    """
    return blocks.select(*keep, F.posexplode(lines(F.col(body))).alias("pos", "line")) \
        .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")

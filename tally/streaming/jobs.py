"""Streaming forms of the corpus, log and load jobs (Structured Streaming).

Every job reads a Parquet source folder as a stream, keeps its progress and
state under a checkpoint folder, and runs with an ``availableNow`` trigger:
it processes everything present, in micro-batches, and stops.  Run it again
with the same folders and it resumes from the saved progress, neither
losing nor repeating input.  Pass ``once=False`` to keep it running instead.

Sinks are exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` sinks write each micro-batch to a folder named after the
batch id with overwrite, so a replayed batch replaces its own output.

State grows with the keys seen (words, line ids, distinct lines); no event
time bound can drop it without losing late rows, which the jobs must count.
Use the RocksDB state store provider for large state (the session defaults
of `tally.session.build_session` do).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.logs import address, address_prefix, field, ip_bucket, month_bucket, strip_trailing_cr
from tally.operators.words import explode_tokens
from tally.sources.catalog import TableDef
from tally.sources.delimited import classify_lines, load_table
from tally.sources.sinks import run_writes


@dataclass(frozen=True)
class StreamLayout:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> StreamLayout:
        folder = folder.rstrip("/")
        return cls(f"{folder}/output", f"{folder}/checkpoint")


def _located(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def read_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                bytes_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of `source` (schema taken from them).

    `source` is a folder that receives new files; a single Parquet file is
    read as the matching file of its folder.  A micro-batch takes all files
    that wait, unless their number or size is limited.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    files, located = _located(spark, source)
    if not files.getFileStatus(located).isDirectory():
        folder, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def _run(writer, once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _epoch_writer(output: str, complete: bool = True):
    """foreachBatch function writing each micro-batch's rows to ``output/epoch=<id>``.

    If the rows are the complete table, older tables that this run wrote are
    removed, except the last one, which may still be read.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        written.append(f"{output}/epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(written[-1])
        if complete and len(written) > 2:
            files, old = _located(batch.sparkSession, written.pop(0))
            files.delete(old, True)
    return write


def latest_epoch(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete table that `_epoch_writer` finished, found by the folders' names."""
    files, located = _located(spark, output)
    epochs = sorted((int(f.getPath().getName().partition("=")[2]) for f in files.listStatus(located)
                     if f.getPath().getName().startswith("epoch=")), reverse=True)
    for epoch in epochs:
        if files.exists(_located(spark, f"{output}/epoch={epoch}/_SUCCESS")[1]):
            return spark.read.parquet(f"{output}/epoch={epoch}")
    raise FileNotFoundError(f"no finished table under {output}")


# ---------------------------------------------------------------- corpus

def latest_values(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """The current table from epochs that hold only changed rows: per key, its newest row."""
    changes = spark.read.parquet(output)
    values = [c for c in changes.columns if c not in key and c != "epoch"]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_row"))
    return newest.select(*key, "_row.*")


def running_word_count(blocks: DataFrame, layout: StreamLayout, once: bool = True,
                       publish: str = "complete") -> StreamingQuery:
    """Keep (word, n) over all blocks seen.

    ``publish="complete"`` writes the complete table each micro-batch (read it
    with `latest_epoch`); ``publish="changes"`` writes only the words whose
    count changed, so a micro-batch costs its own size rather than the whole
    vocabulary (read the current table with `latest_values`).
    """
    if publish not in ("complete", "changes"):
        raise ValueError("publish must be 'complete' or 'changes'")
    counts = explode_tokens(blocks, "body").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("complete" if publish == "complete" else "update")
              .option("checkpointLocation", layout.checkpoint)
              .foreachBatch(_epoch_writer(layout.output, publish == "complete")))
    return _run(writer, once)


# ---------------------------------------------------------------- access log

def running_ip_bucket_counts(log: DataFrame, layout: StreamLayout, once: bool = True) -> StreamingQuery:
    """Keep (bucket, lines) = distinct line ids per address bucket; complete table per batch."""
    text = strip_trailing_cr(F.col("line"))
    keyed = log.select("line_id", ip_bucket(address_prefix(address(text))).alias("bucket")) \
        .dropDuplicates(["line_id"])
    counts = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", layout.checkpoint)
              .foreachBatch(_epoch_writer(layout.output)))
    return _run(writer, once)


def route_new_lines_by_month(log: DataFrame, layout: StreamLayout, once: bool = True) -> StreamingQuery:
    """Append each new distinct non-empty line text to its month folder (``bucket=N``)."""
    text = strip_trailing_cr(F.col("line"))
    lines = log.select(text.alias("line")).where(F.col("line") != "").dropDuplicates(["line"])
    routed = lines.select(month_bucket(field(F.col("line"), 2)).alias("bucket"), "line")
    writer = (routed.writeStream.outputMode("append").format("text")
              .option("checkpointLocation", layout.checkpoint)
              .partitionBy("bucket").option("path", layout.output))
    return _run(writer, once)


# ---------------------------------------------------------------- loading

def continuous_load(lines: DataFrame, tables: dict[str, TableDef], layout: StreamLayout,
                    once: bool = True) -> StreamingQuery:
    """Append accepted rows of every target to ``output/tables/<name>`` and rejects apart.

    Rows keep their delivery batch.  Each micro-batch is written under its
    batch id, so a replayed micro-batch replaces its own files.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        writes = [lambda t=table: load_table(batch, t, keep=("batch",)).write.mode("overwrite")
                  .parquet(f"{layout.output}/tables/{t.name}/epoch={epoch_id}")
                  for table in tables.values()]
        writes.append(lambda: classify_lines(batch, tables).where(F.col("reason") != "blank")
                      .select("file_name", "line_no", "line", "reason")
                      .write.mode("overwrite").parquet(f"{layout.output}/rejects/epoch={epoch_id}"))
        run_writes(writes)

    writer = lines.writeStream.option("checkpointLocation", layout.checkpoint).foreachBatch(write)
    return _run(writer, once)

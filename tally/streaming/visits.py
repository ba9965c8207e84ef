"""Visits of users while the access log streams in.

Entries come in the order in which the collector received them, but up to
`lateness` after they were written.  A user's open visits are the only state: a
visit is delivered, and forgotten, once the log has moved so far that no entry
that could still join it would be in time.  Entries that come later than that
are written apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tally.functions.logs import field, strip_trailing_cr, written_instant
from tally.streaming.jobs import StreamLayout, _run

GAP, LATENESS = timedelta(minutes=30), timedelta(hours=72)
DISORDER = "1 hour"  # rows may come so far out of the order of received_at

_VISITS = "user_name string, started_at timestamp, ended_at timestamp, entries bigint"
_STATE = "started array<bigint>, ended array<bigint>, entries array<bigint>"


def join_visits(starts: np.ndarray, ends: np.ndarray, entries: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join pieces of visits that are no more than `gap` apart."""
    order = np.argsort(starts, kind="stable")
    starts, ends, entries = starts[order], np.maximum.accumulate(ends[order]), entries[order]
    first = np.flatnonzero(np.append(True, starts[1:] - ends[:-1] > gap))
    return starts[first], np.append(ends[first[1:] - 1], ends[-1]), np.add.reduceat(entries, first)


def _visits_of_user(gap: timedelta, lateness: timedelta):
    """Times are seconds in the state; the watermark and timeouts are milliseconds."""
    pause, wait = int(gap.total_seconds()), int((gap + lateness).total_seconds())

    def run(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits = tuple(np.array(x, np.int64) for x in (state.get if state.exists else ([], [], [])))
        for part in parts:
            at = part["at"].to_numpy(np.int64)
            pieces = (np.concatenate(x) for x in zip(visits, (at, at, np.ones_like(at)), strict=True))
            visits = join_visits(*pieces, pause) if len(at) or len(visits[0]) else visits
        now = state.getCurrentWatermarkMs()
        done = (visits[1] + wait) * 1000 < now
        started, ended, entries = (x[~done] for x in visits)
        if len(started):
            state.update((started.tolist(), ended.tolist(), entries.tolist()))
            state.setTimeoutTimestamp(max(now, int(ended.min() + wait) * 1000) + 1)
        elif state.exists:
            state.remove()
        if done.any():
            yield pd.DataFrame({"user_name": key[0], "started_at": pd.to_datetime(visits[0][done], unit="s"),
                                "ended_at": pd.to_datetime(visits[1][done], unit="s"), "entries": visits[2][done]})
    return run


def follow_visits(log: DataFrame, layout: StreamLayout, gap: timedelta = GAP, lateness: timedelta = LATENESS, once: bool = True) -> None:
    """Append finished visits to ``output/visits`` and entries that came too late to ``output/late``.

    log: line_id, line and received_at as a stream.  Repeated rows (same line_id
    and received_at) count once; they are remembered only until the log has
    moved on, and dropped after that.  `open_visits` reads the rest.
    """
    text = strip_trailing_cr(F.col("line"))
    at = written_instant(field(text, 2))
    entries = log.withWatermark("received_at", DISORDER).dropDuplicates(["line_id", "received_at"]) \
        .select("line_id", "line", "received_at", field(text, 3).alias("user_name"), F.unix_seconds(at).alias("at")) \
        .where("user_name <> '' and at is not null")
    late = F.unix_micros("received_at") - F.col("at") * 1_000_000 > int(lateness.total_seconds()) * 1_000_000
    visits = entries.where(~late).select("user_name", "at", "received_at").groupBy("user_name") \
        .applyInPandasWithState(_visits_of_user(gap, lateness), _VISITS, _STATE, "append", "EventTimeTimeout")
    for name, rows in (("visits", visits), ("late", entries.where(late).select("line_id", "line", "received_at"))):
        writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{layout.checkpoint}/{name}")
        _run(writer.option("path", f"{layout.output}/{name}"), once)


def open_visits(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The visits that further entries may still join, read from the saved state of `follow_visits`."""
    saved = spark.read.format("statestore").option("operatorId", 0).load(f"{layout.checkpoint}/visits")
    visits = F.inline(F.arrays_zip("value.groupState.started", "value.groupState.ended", "value.groupState.entries"))
    return saved.select("key.user_name", visits).toDF("user_name", "started", "ended", "entries") \
        .select("user_name", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"), "entries")

"""Lasting changes of level in hourly counts, apart from their daily rhythm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_starts(counts: np.ndarray, expected: np.ndarray, penalty: float) -> list[int]:
    """Where new segments start, so that the costs of all segments and `penalty` per break are least.

    A segment with c entries where e were expected costs -2 c ln(c / e).  Of
    equal sums the one with fewer breaks counts, then the one with earlier
    breaks.  Starts that can't lead to a best sum any more are given up, which
    keeps the work near linear when breaks occur.
    """
    total_c, total_e = np.concatenate([[0.0], np.cumsum(counts)]), np.concatenate([[0.0], np.cumsum(expected)])
    best, breaks, previous = np.zeros(len(counts) + 1), np.zeros(len(counts) + 1, np.int64), np.zeros(len(counts) + 1, np.int64)
    best[0] = -penalty
    starts = np.zeros(1, np.int64)
    for end in range(1, len(counts) + 1):
        c, e = total_c[end] - total_c[starts], total_e[end] - total_e[starts]
        with np.errstate(divide="ignore", invalid="ignore"):
            through = best[starts] + np.where(c > 0, -2 * c * np.log(c / e), 0.0)
        sums = through + penalty
        low = sums.min()
        equal = starts[sums <= low + 1e-9 * max(1.0, abs(low))]
        fewest = equal[breaks[equal] == breaks[equal].min()]
        previous[end] = fewest[0]
        best[end], breaks[end] = low, breaks[fewest[0]] + 1
        starts = np.append(starts[through <= low + 1e-6 * max(1.0, abs(low))], end)
    found, at = [], len(counts)
    while previous[at] > 0:
        at = int(previous[at])
        found.append(at)
    return found[::-1]


def level_breaks(hourly: DataFrame, series: str, hour: str, entries: str, penalty: float = 30.0) -> DataFrame:
    """(series, broke_at, level_before, level_after) for every lasting change of level.

    hourly: one row per series and hour (a timestamp) with entries; hours in
    between count 0.  What an hour should hold is the mean of the series at that
    hour of day.  A level is the entries of a segment over those expected.
    Only the hourly counts of one series meet in a task.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        counts = np.zeros(int(rows["hour"].iloc[-1] - rows["hour"].iloc[0]) + 1)
        counts[(rows["hour"] - rows["hour"].iloc[0]).to_numpy()] = rows["entries"]
        of_day = (np.arange(len(counts)) + int(rows["hour"].iloc[0])) % 24
        expected = (np.bincount(of_day, counts, 24) / np.maximum(1, np.bincount(of_day, minlength=24)))[of_day]
        starts = segment_starts(counts, expected, penalty)
        edges = [0, *starts, len(counts)]
        with np.errstate(divide="ignore", invalid="ignore"):
            levels = [float(np.nan_to_num(counts[a:b].sum() / expected[a:b].sum())) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"series": rows["series"].iloc[0], "hour": [int(rows["hour"].iloc[0]) + s for s in starts],
                             "level_before": levels[:-1], "level_after": levels[1:]})

    numbered = hourly.select(F.col(series).alias("series"), F.floor(F.unix_seconds(hour) / 3600).alias("hour"), F.col(entries).alias("entries"))
    found = numbered.groupBy("series").applyInPandas(run, "series string, hour long, level_before double, level_after double")
    return found.select(F.col("series").alias(series), F.timestamp_seconds(F.col("hour") * 3600).alias("broke_at"), "level_before", "level_after")

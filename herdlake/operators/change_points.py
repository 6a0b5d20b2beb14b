"""Hours when a cow's metrics shift lastingly against the herd."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.rollups import HERD_NAMES, HOURLY_MEANS

LEAST = 6  # hours of a stretch
PENALTY = 3.0  # of a division, times ln(n) and the noise of neighbouring hours
CHANGES = "cow_id long, metric string, change_hour timestamp, mean_before double, mean_after double"


def divisions_of(series: list[np.ndarray]) -> list[list[int]]:
    """Where to divide each series into stretches so that squared distances from their means plus penalties are least.

    Each end takes its best start among those still in question. A start that costs more than a division at some end
    can't win once a whole stretch fits behind that end. Ties go to fewer divisions, then to earlier ones.
    All series take each step together; what lies behind the end of a shorter one doesn't count.
    """
    series = [s if len(s) >= 2 * LEAST else s[:0] for s in series]
    sizes, rows = np.array([len(s) for s in series]), np.arange(len(series))
    n = sizes.max(initial=0)
    sums, squares, penalty = np.zeros((len(series), n + 1)), np.zeros((len(series), n + 1)), np.zeros((len(series), 1))
    for row, values in enumerate(series):
        if len(values):
            penalty[row] = PENALTY * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
            values = values - values.mean()
            sums[row, 1 : len(values) + 1], squares[row, 1 : len(values) + 1] = np.cumsum(values), np.cumsum(values**2)
    tie = 1e-12 * squares[rows, sizes][:, None]
    cost, count, start = np.full((len(series), n + 1), np.inf), np.zeros((len(series), n + 1), np.int64), np.zeros((len(series), n + 1), np.int64)
    cost[:, :1], starts, last = -penalty, np.array([0]), np.repeat(sizes[:, None], n + 1, axis=1)
    for end in range(LEAST, n + 1):
        if end >= 2 * LEAST:
            starts = np.append(starts[(last[:, starts] >= end).any(axis=0)], end - LEAST)
        spread = squares[:, end, None] - squares[:, starts] - (sums[:, end, None] - sums[:, starts]) ** 2 / (end - starts)
        total = cost[:, starts] + np.maximum(spread, 0) + penalty
        total[last[:, starts] < end] = np.inf
        least = total.min(axis=1, keepdims=True)
        best = np.where(total <= least + tie, count[:, starts], n + 1).argmin(axis=1)
        cost[:, end], count[:, end], start[:, end] = least[:, 0], count[rows, starts[best]] + 1, starts[best]
        row, beaten = np.nonzero(total - penalty > least + tie)
        last[row, starts[beaten]] = np.minimum(last[row, starts[beaten]], end + LEAST - 1)
    found = []
    for row, size in enumerate(sizes):
        cuts, at = [], start[row, size]
        while at:
            cuts.append(int(at))
            at = start[row, at]
        found.append(cuts[::-1])
    return found


def divisions(values: np.ndarray) -> list[int]:
    """Where to divide a single series; see :func:`divisions_of`."""
    return divisions_of([values])[0]


def cow_change_points(cow_vs_herd: DataFrame) -> DataFrame:
    """One row per lasting shift of a cow's metric against the herd, with the means of the stretches on either side.

    The cow's hourly means less the herd's are divided by :func:`divisions_of`; NaN is left out and gaps don't matter. Differences count
    to nine decimals, so that rounding isn't taken for a shift. A group is one cow, with one row per observed hour; her metrics are
    divided together.
    """
    pairs = {m: F.round(F.col(HOURLY_MEANS[m]) - F.col(HERD_NAMES[m]), 9) for m in HOURLY_MEANS}
    rows = cow_vs_herd.select("cow_id", "hour_ts", *(apart.alias(m) for m, apart in pairs.items()))

    def shifts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("hour_ts")
        hours, metrics = group["hour_ts"].to_numpy(), {m: group[m].to_numpy(dtype=np.float64) for m in HOURLY_MEANS}
        found = []
        for metric, cuts in zip(metrics, divisions_of([values[~np.isnan(values)] for values in metrics.values()])):
            there = ~np.isnan(metrics[metric])
            means = [part.mean() for part in np.split(metrics[metric][there], cuts)] if cuts else []
            found += zip([metric] * len(cuts), hours[there][cuts] if cuts else [], means[:-1], means[1:])
        out = pd.DataFrame(found, columns=["metric", "change_hour", "mean_before", "mean_after"])
        out.insert(0, "cow_id", group["cow_id"].iloc[0])
        return out

    return rows.groupBy("cow_id").applyInPandas(shifts, CHANGES)

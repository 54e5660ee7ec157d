"""Lasting changes of level in short series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd

SEGMENTS = (
    "athlete_id long, p_throws string, pitch_type string, measure string, "
    "segment int, first_date date, last_date date, n_dates long, mean_value double"
)
# Shortest segment, and the weight of a cut in units of ln(n) times the noise.
LEAST_DATES = 3
CUT_WEIGHT = 3.0


def best_cuts(values: np.ndarray, least: int = LEAST_DATES, weight: float = CUT_WEIGHT) -> list[int]:
    """Starts of the segments that cost least.

    A segmentation costs the squared distances from the segments' means, plus
    ``weight * ln(n)`` times the noise for each cut.  The noise is half the mean
    squared difference of neighbouring values, so a change of level hardly adds to
    it.  Dynamic programming over all places of the last cut finds the optimum.
    """
    n = len(values)
    if n < 2 * least or (values == values[0]).all():
        return [0]
    penalty = weight * np.log(n) * np.sum(np.diff(values) ** 2) / (2 * (n - 1))
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    # The first segment has no cut before it.
    cost[0] = -penalty
    for stop in range(least, n + 1):
        starts = np.arange(stop - least + 1)
        inside = squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / (stop - starts)
        total = cost[starts] + inside + penalty
        last[stop] = np.argmin(total)
        cost[stop] = total[last[stop]]
    cuts, stop = [], n
    while stop:
        stop = int(last[stop])
        cuts.append(stop)
    return cuts[::-1]


def cut_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of each row's ``points`` (day, value), which are in order of time."""
    epoch = dt.date(1970, 1, 1)
    for batch in batches:
        rows = []
        for *series, points in batch.itertuples(index=False, name=None):
            days, values = [p["day"] for p in points], np.array([p["value"] for p in points])
            starts = best_cuts(values)
            for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
                first, last = (epoch + dt.timedelta(days=int(days[i])) for i in (a, b - 1))
                rows.append((*series, number, first, last, b - a, float(values[a:b].mean())))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])

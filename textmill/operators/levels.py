"""Periods of steady level in each station's readings, to find moved, replaced or faulty sensors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import ship_by_value

ship_by_value(__name__)

#: Cuts whose sizes differ by less are equally large; the earliest is made.
SAME_SIZE = 1e-9


def steady_periods(counts: np.ndarray, sums: np.ndarray, spread: float, least: float) -> list[tuple[int, int]]:
    """``(first, end)`` of the periods of a series of months with ``counts`` readings and summed deviations ``sums``."""
    n, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0.0], np.cumsum(sums)])
    periods, open_parts = [], [(0, len(counts))]
    while open_parts:
        first, end = open_parts.pop()
        cuts = np.arange(first + 1, end)
        before, after = (n[cuts] - n[first]).astype(float), (n[end] - n[cuts]).astype(float)
        apart = np.abs((total[cuts] - total[first]) / before - (total[end] - total[cuts]) / after)
        sizes = apart * np.sqrt(before * after / (before + after)) / spread if spread else np.zeros(len(cuts))
        if len(cuts) and sizes.max() >= least - SAME_SIZE:
            cut = int(cuts[np.argmax(sizes >= sizes.max() - SAME_SIZE)])
            open_parts += [(cut, end), (first, cut)]
        else:
            periods.append((first, end))
    return periods


def station_level_shifts(readings: DataFrame, least: float = 5.0) -> DataFrame:
    """``source_file, first_month, last_month, n_readings, level``: each station's periods of steady level.

    ``readings`` has ``source_file, ts, temp``. A reading's deviation is its
    distance from the station's mean of that calendar month. A period is cut
    between two months where the means of both sides lie furthest apart for
    their numbers of readings, if that is at least ``least`` times what
    chance alone makes usual; ``level`` is the period's mean deviation.

    Readings are added up by month inside each task, so a station brings one
    row per month, however many readings it has.
    """
    month = F.trunc("ts", "month")
    temp = F.col("temp").cast("long")
    months = readings.groupBy("source_file", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(temp).alias("total"), F.sum((temp * temp).cast("decimal(20,0)")).cast("string").alias("squares")
    )

    def periods_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        calendar = [day.month for day in rows["month"]]
        sums: dict[int, list[int]] = {}
        for key, *values in zip(calendar, rows["n"], rows["total"], rows["squares"]):
            sums[key] = [a + int(b) for a, b in zip(sums.get(key, [0, 0, 0]), values)]
        # Whole numbers until the division, so that equal readings have no spread at all.
        variance = sum((n * squares - total**2) / n for n, total, squares in sums.values()) / int(rows["n"].sum())
        normal = np.array([sums[key][1] / sums[key][0] for key in calendar])
        counts = rows["n"].to_numpy()
        deviations = rows["total"].to_numpy() - counts * normal
        return pd.DataFrame(
            [
                (rows["source_file"][0], rows["month"][first], rows["month"][end - 1], counts[first:end].sum(),
                 round(deviations[first:end].sum() / counts[first:end].sum(), 3) + 0.0)
                for first, end in steady_periods(counts, deviations, math.sqrt(variance), least)
            ],
            columns=["source_file", "first_month", "last_month", "n_readings", "level"],
        )

    schema = "source_file string, first_month date, last_month date, n_readings bigint, level double"
    return months.groupBy("source_file").applyInPandas(periods_of, schema)

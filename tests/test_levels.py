import datetime as dt
import random
import statistics

from textmill.operators.levels import station_level_shifts

SCHEMA = "source_file string, ts timestamp, temp int"


def shifts_by_hand(rows, least=5):
    """``rows`` of one station."""
    by_month = {}
    for ts, temp in rows:
        by_month.setdefault(ts.month, []).append(temp)
    deviations = sorted((ts.date().replace(day=1), temp - statistics.fmean(by_month[ts.month])) for ts, temp in rows)
    spread = statistics.pstdev(d for _, d in deviations)

    def split(part):
        months = sorted({m for m, _ in part})
        best, at = 0, None
        for month in months[1:] if spread else []:
            a, b = [d for m, d in part if m < month], [d for m, d in part if m >= month]
            size = abs(statistics.fmean(a) - statistics.fmean(b)) * (len(a) * len(b) / len(part)) ** 0.5 / spread
            if size > best + 1e-9:
                best, at = size, month
        if best >= least:
            return split([x for x in part if x[0] < at]) + split([x for x in part if x[0] >= at])
        return [(months[0], months[-1], len(part), round(statistics.fmean(d for _, d in part), 3) + 0.0)]

    return split(deviations)


def test_finds_planted_shifts(spark):
    rng = random.Random(4)
    stations = {"moved": [], "steady": [], "flat": []}
    for month in range(72):
        for _ in range(rng.randint(0, 4)):
            ts = dt.datetime(1999 + month // 12, month % 12 + 1, rng.randint(1, 28), 12)
            season = 10 * (month % 12 in range(4, 9))
            shift = 6 if 20 <= month < 45 else 0
            stations["moved"].append((ts, season + shift + rng.randint(-2, 2)))
            stations["steady"].append((ts, season + rng.randint(-2, 2)))
            stations["flat"].append((ts, -season))
    stations["once"] = [(dt.datetime(2001, 1, 31, 23, 59), -7)] * 3
    rows = [(name, *row) for name, found in stations.items() for row in found]
    got = {}
    for r in station_level_shifts(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.source_file, []).append(tuple(r)[1:])
    assert {name: sorted(found) for name, found in got.items()} == {name: shifts_by_hand(found) for name, found in stations.items()}
    assert len(got["moved"]) == 3 and len(got["steady"]) == len(got["flat"]) == 1


def test_no_readings(spark):
    assert station_level_shifts(spark.createDataFrame([], SCHEMA)).collect() == []

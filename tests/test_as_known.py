"""Features as known at decision time, and calibrated forecasts, against plain versions on rows made up for the tests."""

import datetime as dt
import random

import pandas as pd
import pytest

from minutewise.config import HORIZONS
from minutewise.operators import features as feat
from minutewise.operators import as_known
from minutewise.operators.as_known import DECISIONS_AT_ONCE, features_as_known
from minutewise.operators.calibration import calibrate, squared_errors
from minutewise.operators.rollup import kept_minute_rollup
from test_cases import HEADER, LANDED, T0


@pytest.mark.parametrize("at_once", [7, DECISIONS_AT_ONCE])
def test_features_as_known_equal_a_table_per_decision(spark, monkeypatch, at_once):
    """For each decision, the ordinary feature table is built from only the lines that had landed by then."""
    monkeypatch.setattr("minutewise.operators.as_known.DECISIONS_AT_ONCE", at_once)
    draw = random.Random(at_once)
    lines = []
    for _ in range(500):
        second = draw.choice([draw.randrange(0, 5400), draw.randrange(0, 5400), -5])
        landed = 86400 + second + draw.choice([1, 1, 2, 40, 60, 120, 300, 1900, 90000])
        lines.append(("x/day_1.csv", HEADER, str(86400 + second), draw.choice(["id", "id", None]), draw.choice("aab"), "p", 1,
                      draw.choice(["0", "2"]), 1.0, None, T0 + dt.timedelta(seconds=landed)))
    got = {(r.funcName, r.minute): r for r in features_as_known(spark.createDataFrame(lines, LANDED)).collect()}

    copies = []
    for minute in range(95):
        until = T0 + dt.timedelta(days=1, minutes=minute + 2)
        copies += [(*line[:4], f"{line[4]} {minute}", *line[5:]) for line in lines if line[-1] <= until]
    keys = ("funcName",)
    table = feat.build_feature_table(kept_minute_rollup(spark.createDataFrame(copies, LANDED), keys), keys).collect()
    want = {(r.funcName[0], r.minute): r for r in table if r.funcName.split()[1] == str(r.minute)}
    full = feat.build_feature_table(kept_minute_rollup(spark.createDataFrame(lines, LANDED), keys), keys).collect()
    labels = {(r.funcName, r.minute): tuple(r)[-3:] for r in full}
    assert {k for k in got if k[1] < 95} == set(want) and len(want) > 50
    for k, row in want.items():
        expected = row.asDict() | dict(zip(HORIZONS, labels[k])) | {"funcName": k[0]}
        assert got[k].asDict() == pytest.approx(expected), [c for c, v in got[k].asDict().items() if v != expected[c]]


def test_short_days_are_worked_out_together(monkeypatch):
    draw = random.Random(3)
    rows = [(series, minute, min(1439, minute + draw.choice([0, 0, 1, 30])), draw.randrange(4), draw.randrange(2))
            for series in range(300) for minute in draw.sample(range(1440), 1 + series % 40) for _ in range(2)]
    versions = pd.DataFrame(rows, columns=["series", "minute", "known", "total", "cold"])
    alone = pd.concat([as_known.features_of_days(day) for _, day in versions.groupby("series")])

    calls, one_call = [], as_known.features_at
    monkeypatch.setattr(as_known, "features_at", lambda *given: calls.append(1) or one_call(*given))
    together = as_known.features_of_days(versions)
    order = ["series", "minute"]
    pd.testing.assert_frame_equal(*(t.sort_values(order).reset_index(drop=True) for t in (alone, together)))
    assert len(calls) < 20


def pooled(points):
    """The closest non-decreasing values, by merging neighbours that fall; points are (score, label) in order."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [a for s, a in points if s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return [(s, total / n) for total, n, scores in blocks for s in scores]


def test_calibration_equals_pooling_neighbours(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(3000):
        score = round(draw.random() ** 2, draw.choice([1, 2, 9]))
        rows.append((draw.choice(["val", "test"]), score, int(draw.random() < score ** 0.5)))
    rows += [("test", None, 1), ("test", -0.5, 0), ("test", 2.0, 0), ("train", 0.5, 0)]
    scored = spark.createDataFrame(rows, "split string, prob double, actual int").repartition(8)
    values = pooled([r[1:] for r in rows if r[0] == "val"])

    def at(score):
        below, above = [p for p in values if p[0] <= score], [p for p in values if p[0] >= score]
        if not below or not above or below[-1][0] == score:
            return (below[-1] if below else above[0])[1]
        (x0, y0), (x1, y1) = below[-1], above[0]
        return y0 + (y1 - y0) * (score - x0) / (x1 - x0)

    out = calibrate(scored)
    got = out.collect()
    assert len(got) == sum(r[0] == "test" for r in rows)
    for r in got:
        assert r.calibrated == (None if r.prob is None else pytest.approx(at(r.prob)))
    errors = squared_errors(out).first()
    assert errors.after < errors.before


def test_calibration_without_rows_to_fit_on(spark):
    scored = spark.createDataFrame([("test", 0.5, 1)], "split string, prob double, actual int")
    assert [r.calibrated for r in calibrate(scored).collect()] == [None]

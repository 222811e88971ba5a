"""Container time and feature drift against plain versions, on small rows made up for the tests."""

import math
import random
from collections import defaultdict

import pytest

from minutewise.operators.containers import idle_container_cost
from minutewise.operators.drift import feature_drift
from test_cases import HEADER, LANDED, T0

CATALOG = "funcName string, keepAliveSec int, memoryMB int"


def second_by_second(requests, settings):
    """Every container's seconds up and busy, one by one."""
    up, busy = defaultdict(set), defaultdict(set)
    for fn, cluster, pod, start, runtime in requests:
        if pod is None or fn not in settings or settings[fn][0] is None:
            continue
        runtime = 0 if runtime is None or math.isnan(runtime) or runtime < 0 else int(runtime)
        busy[fn, cluster, pod] |= set(range(start, start + runtime))
        up[fn, cluster, pod] |= set(range(start, start + runtime + settings[fn][0]))
    out = {}
    for fn in {k[0] for k in up}:
        own = [k for k in up if k[0] == fn]
        at_once = defaultdict(int)
        for k in own:
            for second in up[k]:
                at_once[second] += 1
        u, b, memory = sum(len(up[k]) for k in own), sum(len(busy[k]) for k in own), settings[fn][1]
        out[fn] = (len(own), u, b, None if memory is None else (u - b) * memory / 1024, max(at_once.values(), default=0))
    return out


@pytest.mark.parametrize("slot_seconds", [7, 600, 10**6])
def test_container_cost_equals_counting_seconds(spark, slot_seconds):
    """Runs cross midnight, overlap, touch and repeat; the size of the time slots changes nothing."""
    draw = random.Random(slot_seconds)
    settings = {"a": (20, 512), "b": (0, None), "c": (None, 128), "d": (300, 1024)}
    requests = []
    for _ in range(400):
        fn = draw.choice("aaabcde")
        start = 86400 + draw.choice([draw.randrange(-900, 0), draw.randrange(0, 900)])
        requests.append((fn, draw.choice(["x", "y"]), draw.choice(["p", "q", None]), start,
                         draw.choice([0, 5, 40, 7, None, math.nan, -3])))
    requests += requests[:50]
    requests.append(("b", "x", "idle", 5, None))
    lines = [(f"{cluster}/day_{start // 86400}.csv", HEADER, str(start), "id", fn, pod, 1, "0",
              None if runtime is None else runtime * 1000.0, None, T0) for fn, cluster, pod, start, runtime in requests]
    got = idle_container_cost(spark.createDataFrame(lines, LANDED), spark.createDataFrame(
        [(fn, *s) for fn, s in settings.items()], CATALOG), slot_seconds=slot_seconds).collect()
    want = second_by_second(requests, settings)
    assert {r.funcName: tuple(r)[1:] for r in got} == {fn: pytest.approx(row) for fn, row in want.items()}


@pytest.mark.parametrize("ranges", [2, 128])
def test_drift_equals_trying_every_value(spark, ranges):
    draw = random.Random(3)
    rows = [(draw.choice([0, 1, 2, 5, 6, 9]), float(draw.choice([0, 0, 0, draw.random(), draw.randrange(4)])), draw.gauss(0, 1))
            for _ in range(600)] + [(7, 50.0, -0.0), (7, 50.0, 0.0)]
    frame = spark.createDataFrame(rows, "day int, x double, y double")
    got = {(r.day, r.feature): r for r in feature_drift(frame, ("x", "y"), (0, 1, 2), (5, 6, 7, 8), ranges).collect()}
    assert set(got) == {(d, f) for d in (5, 6, 7) for f in ("x", "y")}
    for (day, feature), row in got.items():
        at = 1 if feature == "x" else 2
        train = [round(r[at], 6) for r in rows if r[0] <= 2]
        own = [round(r[at], 6) for r in rows if r[0] == day]
        distance = max(abs(sum(a <= v for a in own) / len(own) - sum(a <= v for a in train) / len(train)) for v in train + own)
        assert (row.rows, row.distance) == (len(own), pytest.approx(distance))
        assert (row.train_mean, row.day_mean) == (pytest.approx(sum(train) / len(train)), pytest.approx(sum(own) / len(own)))
    assert got[7, "x"].distance == 1


def test_drift_without_training_rows(spark):
    row = feature_drift(spark.createDataFrame([(5, 1.0)], "day int, x double"), ("x",), (0,), (5,)).first()
    assert tuple(row) == (5, "x", 1, None, 1.0, None)

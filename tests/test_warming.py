"""Warming windows by hand, and controller settings against one replay each."""

import random

import numpy as np
import pytest

from minutewise.operators.policy import run_controller
from minutewise.operators.schedule import warming_schedule, warming_windows
from minutewise.operators.tuning import GRID, replay_settings, tune_controller


def test_windows_join_across_gaps_and_midnight(spark):
    """Made-up forecasts: windows that overlap, touch, or are one minute apart."""
    asks = [("f", 1, 10), ("f", 1, 12), ("f", 1, 17), ("f", 1, 23), ("f", 1, 1437), ("f", 2, 2), ("g", 1, 1439)]
    rows = [(*a, 0.5) for a in asks] + [("f", 1, 30, 0.49), ("f", 1, 31, None)]
    windows = warming_windows(spark.createDataFrame(rows, "funcName string, day int, minute int, prob double"))
    minutes = spark.createDataFrame([("f", 1, 10, 5, 5), ("f", 1, 11, 1, 0), ("f", 1, 22, 2, 1), ("f", 1, 23, 4, 4), ("f", 2, 7, 8, 3),
                                     ("g", 1, 20, 1, 1)], "funcName string, day int, minute int, total long, cold long")
    catalog = spark.createDataFrame([("f", 512)], "funcName string, memoryMB int")
    got = sorted(map(tuple, warming_schedule(windows, minutes, catalog).collect()))
    assert got == [("f", 1, 11, 12, 3, 3, 1, 360.0), ("f", 1, 24, 5, 1, 0, 0, 150.0), ("f", 1, 1438, 10, 2, 8, 3, 300.0),
                   ("g", 2, 0, 5, 1, 0, 0, None)]


def random_series(rows, seed):
    draw = random.Random(seed)
    return [draw.choice([None, *[draw.random()] * 9]) for _ in range(rows)], [int(draw.random() < 0.4) for _ in range(rows)]


@pytest.mark.parametrize("rows", [1, 9, 17, 41, 200])
def test_all_settings_at_once_equal_one_replay_each(rows):
    probs, actuals = random_series(rows, rows)
    together = replay_settings(np.array(probs, dtype=float), np.array(actuals))
    for column, (history, step, fp_limit, fn_limit) in enumerate(GRID):
        _, warmed, _ = run_controller(probs, actuals, window=history, step=step, fp_limit=fp_limit, fn_limit=fn_limit)
        assert together[:, column].astype(int).tolist() == warmed.tolist()


def test_choice_of_settings(spark):
    rows = []
    for fn, split, day, seed in (("a", "val", 1, 1), ("b", "val", 1, 2), ("a", "test", 2, 3), ("b", "test", 2, 4)):
        rows += [(fn, split, day, m, p, y) for m, (p, y) in enumerate(zip(*random_series(150, seed)))]
    schema = "funcName string, split string, day int, minute int, prob double, actual int"
    got = {tuple(r)[:4]: r for r in tune_controller(spark.createDataFrame(random.sample(rows, len(rows)), schema)).collect()}
    assert len(got) == 81 and sum(r.chosen for r in got.values()) == 1
    want = {}
    for history, step, fp_limit, fn_limit in GRID:
        result = {}
        for split in ("val", "test"):
            pairs = []
            for fn in ("a", "b"):
                own = [r for r in rows if r[0] == fn and r[1] == split]
                _, warmed, _ = run_controller([r[4] for r in own], [r[5] for r in own], window=history, step=step,
                                              fp_limit=fp_limit, fn_limit=fn_limit)
                pairs += zip(warmed.tolist(), [r[5] for r in own])
            tp, wrong = pairs.count((1, 1)), pairs.count((1, 0)) + pairs.count((0, 1))
            result[split] = (2 * tp / (2 * tp + wrong), pairs.count((0, 1)) / len(pairs), tp + pairs.count((1, 0)))
        row = got[history, step, fp_limit, fn_limit]
        assert (row.val_f1, row.test_f1, row.test_cold_start_rate, row.test_warmings) == (
            pytest.approx(result["val"][0]), pytest.approx(result["test"][0]), pytest.approx(result["test"][1]), result["test"][2])
        want[-round(result["val"][0], 9), history, step, fp_limit, fn_limit] = row.chosen
    assert want[min(want)]


def test_settings_without_rows(spark):
    rows = tune_controller(spark.createDataFrame([], "funcName string, split string, day int, minute int, prob double, actual int")).collect()
    assert len(rows) == 81 and {(r.val_f1, r.test_f1, r.test_cold_start_rate, r.test_warmings) for r in rows} == {(0, 0, None, 0)}
    assert [tuple(r)[:4] for r in rows if r.chosen] == [(15, 0.01, 0.15, 0.15)]

"""Causes of cold starts, keep-alive choices and warming triggers against plain versions, on rows made up for the tests."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from minutewise.operators.causes import cold_start_causes
from minutewise.operators.keepalive import CHOICES, allocate_keepalive
from minutewise.operators.triggers import warming_triggers
from test_cases import HEADER, LANDED, T0

CATALOG = "funcName string, keepAliveSec int, memoryMB int"


def landed(spark, requests):
    """Lines from (function, folder, container, start in seconds, runtime in seconds, cost, user)."""
    return spark.createDataFrame([
        (f"{folder}/day_{int(start // 86400)}.csv", HEADER, str(start), "id", fn, pod, user, cost, runtime * 1000.0, None, T0)
        for fn, folder, pod, start, runtime, cost, user in requests], LANDED)


def cause_of(request, requests, settings):
    fn, folder, _, at, *_ = request
    if settings.get(fn) is None:
        return "unknown"
    before = [r for r in requests if r[:2] == (fn, folder) and r[3] < at]
    if not before:
        return "first"
    free = defaultdict(int)
    for r in before:
        free[r[2]] = max(free[r[2]], r[3] + r[4])
    up = [f for f in free.values() if f + settings[fn] > at]
    return "expired" if not up else "scale_out" if all(f > at for f in up) else "evicted"


@pytest.mark.parametrize("slot_seconds", [7, 600, 10**6])
def test_causes_equal_looking_at_every_container(spark, slot_seconds):
    draw = random.Random(slot_seconds)
    settings = {"a": 20, "b": 0, "c": None, "d": 150}
    requests = [(draw.choice("aaabcde"), draw.choice("xy"), draw.choice(["p", "q", "", None]), 86400 + draw.randrange(-1500, 1500),
                 draw.choice([0, 1, 5, 40]), draw.choice(["0", "1.5", "NA"]), 1) for _ in range(500)]
    requests += requests[:60]
    want = Counter((r[0], cause_of(r, requests, settings)) for r in requests if r[5] == "1.5")
    assert {cause for _, cause in want} == {"unknown", "first", "expired", "scale_out", "evicted"}
    catalog = spark.createDataFrame([(fn, s, 1) for fn, s in settings.items()], CATALOG)
    got = cold_start_causes(landed(spark, requests), catalog, slot_seconds=slot_seconds).collect()
    assert {(r.funcName, r.cause): r.cold_starts for r in got} == want
    for r in got:
        assert r.share == pytest.approx(r.cold_starts / sum(n for (fn, _), n in want.items() if fn == r.funcName))


def costs(starts, keep_alive, memory):
    """(cold starts, megabyte-seconds) of the gaps between distinct starts."""
    starts = sorted(set(starts))
    gaps = [b - a for a, b in zip(starts, starts[1:])]
    return sum(g > keep_alive for g in gaps), sum(min(g, keep_alive) for g in gaps) * memory


@pytest.mark.parametrize("seed, ranges", [(1, 2), (2, 128), (3, 5)])
def test_keep_alive_equals_trying_every_price(spark, seed, ranges):
    draw = random.Random(seed)
    settings = {f"f{i}": (draw.choice([0, 60, 600, 700, 3600]), draw.choice([128, 256, 1024])) for i in range(12)}
    settings |= {"no time": (None, 128), "no memory": (60, None)}
    requests = []
    for fn in settings:
        for first in (86400, 27 * 86400):
            at = first
            for _ in range(draw.choice([2, 10, 25])):
                at += draw.choice([0, 10, 60, 100, 500, 1000, 2000, 5000])
                requests.append((fn, draw.choice("xy"), "p", at, 1, "0", 1))
    requests.append(("f0", "x", "p", 20 * 86400, 1, "0", 1))
    train, test = ({fn: [r[3] for r in requests if r[0] == fn and low <= r[3] // 86400 <= high] for fn in settings}
                   for low, high in ((0, 18), (25, 30)))
    usable = [fn for fn, s in settings.items() if None not in s and len(set(train[fn])) > 1]
    options = {fn: {k: costs(train[fn], k, settings[fn][1]) for k in (*CHOICES, settings[fn][0])} for fn in usable}

    def chosen(price):
        return {fn: min(o, key=lambda k: (o[k][0] + price * o[k][1], o[k][1], k)) for fn, o in options.items()}

    prices = {Fraction(0)} | {Fraction(a[0] - b[0], b[1] - a[1]) for o in options.values() for a in o.values() for b in o.values()
                              if a[1] < b[1] and a[0] >= b[0]}
    budget = sum(options[fn][settings[fn][0]][1] for fn in usable)
    best = next(c for c in map(chosen, sorted(prices)) if sum(options[fn][k][1] for fn, k in c.items()) <= budget)
    got = allocate_keepalive(landed(spark, requests), spark.createDataFrame([(fn, *s) for fn, s in settings.items()], CATALOG),
                             ranges=ranges).collect()
    assert {r.funcName: r.keep_alive for r in got} == best
    for r in got:
        own, memory = settings[r.funcName]
        old, new = costs(test[r.funcName], own, memory), costs(test[r.funcName], r.keep_alive, memory)
        assert (r.keepAliveSec, r.old_cold, r.new_cold) == (own, old[0], new[0])
        assert (r.old_gb_seconds, r.new_gb_seconds) == (pytest.approx(old[1] / 1024), pytest.approx(new[1] / 1024))


def test_keep_alive_without_usable_functions(spark):
    lines = landed(spark, [("a", "x", "p", 5, 1, "0", 1), ("a", "x", "p", 9, 1, "0", 1)])
    assert allocate_keepalive(lines, spark.createDataFrame([("a", None, 1)], CATALOG)).collect() == []


def test_triggers_equal_comparing_all_starts(spark):
    draw = random.Random(4)
    requests = [(draw.choice("abcd"), "x", "p", 86400 + draw.randrange(-3000, 3000), 1, draw.choice(["0", "0", "2"]),
                 draw.choice([1, 1, 2, None])) for _ in range(400)]
    requests += requests[:40] + [("lone", "x", "p", 5, 1, "2", 3)]
    starts = defaultdict(dict)
    for fn, _, _, at, _, cost, user in requests:
        if user is not None:
            starts[user, fn][at] = starts[user, fn].get(at, False) or cost == "2"
    want = {}
    for (user, fn), own in starts.items():
        cold, rated = [s for s, c in own.items() if c], []
        for (other_user, other), theirs in starts.items():
            if other_user == user and other != fn:
                announced = sum(any(0 < s - t <= 60 for t in theirs) for s in cold)
                useful = sum(any(0 < s - t <= 60 for s in cold) for t in theirs)
                if announced:
                    precision, recall = useful / len(theirs), announced / len(cold)
                    f1 = 2 * precision * recall / (precision + recall)
                    rated.append((-round(f1, 9), other, len(cold), announced, useful, precision, recall, f1))
        if rated:
            want[user, fn] = pytest.approx(min(rated)[2:]), min(rated)[1]
    got = {(r.userID, r.funcName): (tuple(r)[3:], r.trigger) for r in warming_triggers(landed(spark, requests)).collect()}
    assert got == want

"""Sketch-based jobs against brute-force exact answers, within each sketch's error bound."""

import numpy as np

from minutewise.plans import ingest as q
from minutewise.plans.ingest_sql import KEPT_LINES_CTE
from oracle import duck_result

# Exact per-line landing delays: seconds from the trace start (2026-03-01 00:00) to landing, minus
# the request instant (day plus time within the day).
EXACT_DELAYS_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT CAST(day AS INTEGER) AS day,
  epoch_us(landed_at) / 1e6 - epoch_us(TIMESTAMP '2026-03-01 00:00:00') / 1e6
    - (CAST(day AS DOUBLE) * 86400 + (CASE WHEN t % 86400 < 0 THEN (t % 86400 + 86400) % 86400 ELSE t % 86400 END))
    AS delay
FROM typed"""

EXACT_DISTINCT_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT funcName, CAST(day AS INTEGER) AS day, count(*) AS lines, count(DISTINCT requestID) AS distinct_ids
FROM typed GROUP BY ALL"""


def test_distinct_requests_within_sketch_error(spark, sf001):
    got = {(r["funcName"], r["day"]): r for r in q.approx_distinct_requests(spark, sf001).collect()}
    want = duck_result(sf001, EXACT_DISTINCT_SQL)
    assert len(got) == len(want) > 0
    for row in want.itertuples(index=False):
        g = got[(row.funcName, row.day)]
        assert g["lines"] == row.lines
        assert abs(g["distinct_ids"] - row.distinct_ids) <= 0.05 * row.distinct_ids


def test_delay_quantiles_within_rank_error(spark, sf001):
    accuracy = 10000
    got = {r["day"]: r for r in q.landing_delay_quantiles(spark, sf001).collect()}
    exact = duck_result(sf001, EXACT_DELAYS_SQL)
    assert set(got) == set(exact["day"].unique())
    for day, part in exact.groupby("day"):
        d = np.sort(part["delay"].to_numpy())
        n = len(d)
        g = got[day]
        assert g["lines"] == n
        assert abs(g["max_delay"] - d[-1]) < 1e-6
        slack = 1.0 / accuracy + 1.0 / n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = g[col]
            # the answer's rank among the exact delays must sit within the sketch's rank error
            lo = np.searchsorted(d, v - 1e-6, "left") / n
            hi = np.searchsorted(d, v + 1e-6, "right") / n
            assert lo - slack <= p <= hi + slack, (day, col, v, lo, hi)

"""Live forecasts of closed minutes, batch by batch, on small rows made up for the test."""

import datetime as dt
from minutewise.operators.features import build_feature_table
from minutewise.session import fresh_path
from minutewise.streaming.live_forecast import forecasts
from minutewise.streaming.minute_counts import final_minute_counts, late_report, merge_batch
from test_cases import LANDED


def test_a_batch_reads_its_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    header = "time,requestID,deployDependencyCost"
    rows = [("c/day_1.csv", header, str(60 * i), f"r{i}", "f", None, None, "1", None, None, dt.datetime(2026, 3, 2, 0, i % 60)) for i in range(90)]
    lines = spark.createDataFrame(rows, LANDED)
    out = fresh_path(spark, "one-read-test")
    merge_batch(spark, lines.mapInArrow(counted, lines.schema), 0, out)
    assert read.value == 90
    # Lines 60 to 89 land long before their minute ends, and none lands late.
    assert final_minute_counts(spark, out).count() == 90 and late_report(spark, out).count() == 0

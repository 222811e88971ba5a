"""The forecasting chain: baseline summary row, bundle round trip, stopping rule, importances, held-out AUC."""

import pytest
from minutewise.operators import learn
from minutewise.operators.training_log import select_checkpoint


def test_rounds_report_the_exact_validation_auc(spark):
    from minutewise.operators import learn
    from minutewise.operators.metrics import roc_auc

    rows = spark.range(0, 80, 1, 2).selectExpr("array(array(float(id % 7), float(id % 5))) AS seq", "int(id % 3 = 0) AS label")
    windows = learn.flat_windows(rows)
    run = learn.fit_sequence_model(windows, windows, hidden=(3,), iterations_per_epoch=2, max_epochs=1)
    want = roc_auc(learn.score_vectors(run.model, windows, keep=("label",)), "label", "prob").first()["auc"]
    assert abs(run.history[0][2] - want) < 1e-12
    one_class = learn.fit_sequence_model(windows, windows.where("label = 0"), hidden=(3,), iterations_per_epoch=2, max_epochs=1)
    assert one_class.history[0][2] is None

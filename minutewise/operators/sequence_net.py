"""Batch scoring of sequence windows with a trained bidirectional recurrent classifier.

The network: one LSTM layer per direction (7 inputs, 64 hidden units each way, zero initial
state, gate blocks i, f, g, o with an input and a hidden bias), read at the last time step;
batch normalisation of the 128 values with running statistics (epsilon 1e-5); a 128 -> 32
linear layer with ReLU; a 32 -> 1 linear layer; sigmoid. At the last step the backward
direction has seen only that one step, so its state is a single cell update from zero.

The weights are a fixed, small set of parameters (about 42,000 numbers) shipped with the task;
windows stream through ``mapInArrow`` in Arrow batches, whose nested value buffers are reshaped
to (batch, steps, features) without touching rows one by one, and are scored with vectorised
NumPy, a block of windows at a time. A window is a column there, so that each gate's values lie
together in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.functions.shipping import ship_package

TENSORS = (
    "fwd.w_input", "fwd.w_hidden", "fwd.b_input", "fwd.b_hidden",
    "bwd.w_input", "bwd.w_hidden", "bwd.b_input", "bwd.b_hidden",
    "norm.gamma", "norm.beta", "norm.running_mean", "norm.running_var",
    "dense1.w", "dense1.b", "dense2.w", "dense2.b",
)

#: Windows scored together. All gates of a step then take about 2 MB, which processor caches hold.
BLOCK_WINDOWS = 1000


def load_weights(weights: DataFrame) -> dict[str, np.ndarray]:
    """The weight table (tensor, n_rows, n_cols, vals row-major) as NumPy arrays."""
    out = {}
    for r in weights.collect():
        arr = np.asarray(r["vals"], dtype=np.float64)
        out[r["tensor"]] = arr.reshape(r["n_rows"], r["n_cols"]) if r["n_cols"] > 1 else arr
    missing = [t for t in TENSORS if t not in out]
    if missing:
        raise ValueError(f"weights lack tensors {missing}")
    return out


def _sigmoid(x):
    y = np.exp(-x)
    y += 1.0
    return np.divide(1.0, y, out=y)


def _layer(w: dict[str, np.ndarray], direction: str) -> np.ndarray:
    """A direction's weights for the stacked state of ``_cell``: hidden, input and both biases."""
    biases = w[f"{direction}.b_input"] + w[f"{direction}.b_hidden"]
    return np.column_stack([w[f"{direction}.w_hidden"], w[f"{direction}.w_input"], biases])


def _cell(state, c, layer):
    """One LSTM step with a window per column; ``state`` stacks hidden values, inputs and a row of ones."""
    i, f, g, o = np.split(layer @ state, 4)
    c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
    return _sigmoid(o) * np.tanh(c), c


def _forward_block(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    batch, steps, features = x.shape
    hidden = w["fwd.w_hidden"].shape[1]
    inputs = np.ascontiguousarray(x.transpose(1, 2, 0))
    layer = _layer(w, "fwd")
    state = np.zeros((hidden + features + 1, batch))
    state[-1] = 1.0
    c = np.zeros((hidden, batch))
    for t in range(steps):
        state[hidden:-1] = inputs[t]
        state[:hidden], c = _cell(state, c, layer)
    h = state[:hidden].copy()
    state[:hidden] = 0.0
    h_b, _ = _cell(state, np.zeros((hidden, batch)), _layer(w, "bwd"))
    v = np.concatenate([h, h_b]).T
    v = (v - w["norm.running_mean"]) / np.sqrt(w["norm.running_var"] + 1e-5) * w["norm.gamma"] + w["norm.beta"]
    d1 = np.maximum(v @ w["dense1.w"].T + w["dense1.b"], 0.0)
    d2 = d1 @ w["dense2.w"].T + w["dense2.b"]
    return _sigmoid(d2.reshape(-1))


def forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Probabilities for a batch of windows shaped (batch, steps, features)."""
    blocks = range(0, max(len(x), 1), BLOCK_WINDOWS)
    return np.concatenate([_forward_block(x[i:i + BLOCK_WINDOWS], w) for i in blocks])


def windows_to_array(seq: pd.Series) -> np.ndarray:
    """Arrow-converted nested arrays (one window per row) as a (batch, steps, features) array."""
    return np.stack([np.stack(list(s)) for s in seq]).astype(np.float64)


def arrow_windows(column: pa.Array) -> np.ndarray:
    """A list<list<float>> Arrow column of equal-shaped windows as a (batch, steps, features) array.

    The values of all windows sit in one buffer, so this is a reshape, not a loop over rows.
    Missing values become NaN. Ragged windows fall back to a per-row conversion.
    """
    n = len(column)
    steps_list = column.flatten()
    values = steps_list.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if n == 0:
        return values.reshape(0, 0, 0)
    steps, rem = divmod(len(steps_list), n)
    feats = len(values) // len(steps_list) if len(steps_list) else 0
    if rem or feats * len(steps_list) != len(values) or \
            pc.any(pc.not_equal(pc.list_value_length(column), steps)).as_py() or \
            pc.any(pc.not_equal(pc.list_value_length(steps_list), feats)).as_py():
        return windows_to_array(column.to_pandas())
    return values.reshape(n, steps, feats)


def score_windows(windows: DataFrame, weights: dict[str, np.ndarray], seq_col: str = "seq",
                  keep=()) -> DataFrame:
    """Add ``prob`` to every window row; ``keep`` lists the columns carried through."""
    ship_package()
    keep = list(keep)
    df = windows.select(*keep, seq_col)
    schema = T.StructType([f for f in df.schema.fields if f.name in keep] + [T.StructField("prob", T.DoubleType())])

    def score(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            probs = forward(arrow_windows(batch.column(seq_col)), weights)
            cols = [batch.column(k) for k in keep] + [pa.array(probs, type=pa.float64())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["prob"])

    return df.mapInArrow(score, schema=schema)


def weights_from_table(weights_df: DataFrame) -> dict[str, np.ndarray]:
    return load_weights(weights_df.select("tensor", "n_rows", "n_cols", F.col("vals")))

"""Logistic regression over hashed text features, fitted to soft labels on a bounded sample."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    find_in_sorted,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    value_counts,
    explode_list_array,
)
from tapewatch.llm.frames import Store


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of full ``texts`` and total ``features`` in one training sample."""

    texts: int = 8_000
    features: int = 12_000_000


def count_features(rows: np.ndarray, columns: np.ndarray) -> Features:
    """Count the occurrences of each (row, column) pair, sorted by row."""
    cells, counts = value_counts(rows << 32 | columns)
    return Features(cells >> 32, cells & 0xFFFFFFFF, counts)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def lot() -> Column:
    """Hash each text to a pseudo-random sampling key. Duplicates share a key and count once."""
    return F.xxhash64("text").alias("lot")


def draw_sample(
    docs: DataFrame,
    candidates: DataFrame,
    featurize: Callable[[pa.Array], Features],
    bound: SampleLimits,
    store: Store,
) -> DataFrame:
    """Sample the candidates with the lowest ``lot`` and add feature ``columns`` and ``values``."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = featurize(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        return to_struct_array(
            columns=to_list_array(sizes, columns.astype(np.int32)),
            values=to_list_array(sizes, values.astype(np.float32)),
        )

    selected_df = F.broadcast(candidates.orderBy("lot").limit(bound.texts))
    texts = docs.select(lot(), "text").join(selected_df, "lot").dropDuplicates(["lot"])
    features = apply_text_udf(
        featurize_batch, "text", "struct<columns: array<int>, values: array<float>>"
    )
    sample = store(
        texts.withColumn("features", features).select(*candidates.columns, "features.*")
    )
    sizes = (
        sample.select("lot", F.size("columns").alias("size")).toArrow().sort_by("lot")
    )
    excess_keys = sizes["lot"].filter(
        np.cumsum(sizes["size"].to_numpy()) > bound.features
    )
    return (
        sample.filter(F.col("lot") < excess_keys[0].as_py())
        if len(excess_keys)
        else sample
    )


def with_target(
    sample: DataFrame, posterior: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a ``target`` column with the label model's posterior for each vote ``pattern``."""
    patterns = sample.select("pattern").distinct().toArrow()
    targets = patterns.append_column(
        "target", [posterior(patterns["pattern"].to_numpy())]
    )
    return sample.join(
        F.broadcast(sample.sparkSession.createDataFrame(targets)), "pattern"
    )


@dataclass(frozen=True)
class LinearScorer:
    """A sparse linear model: sorted feature ``columns`` and their non-zero ``weights``."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def dense_weights(self, dimension: int) -> np.ndarray:
        dense = np.zeros(dimension, np.float32)
        dense[self.columns] = self.weights
        return dense


def compute_feature_masses(sample: DataFrame) -> DataFrame:
    """Sum values by feature ``column``, plain (``mass``) and target-weighted (``target_mass``)."""

    def sum_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=1_000):
                (rows, columns), (_, values) = explode_list_array(
                    chunk["columns"]
                ), explode_list_array(chunk["values"])
                distinct_columns, inverse = np.unique(columns, return_inverse=True)
                masses = [
                    np.bincount(inverse, values * w)
                    for w in (1, chunk["target"].to_numpy()[rows])
                ]
                yield pa.record_batch(
                    [distinct_columns, *masses], ["column", "mass", "target_mass"]
                )

    nonempty_df = sample.filter(F.size("columns") > 0)
    partial_sums = nonempty_df.mapInArrow(
        sum_features, "column int, mass double, target_mass double"
    )
    return partial_sums.groupBy("column").agg(
        *[F.sum(n).alias(n) for n in ("mass", "target_mass")]
    )


def _collect_training_data(
    sample: DataFrame, feature_ids: np.ndarray
) -> tuple[Features, np.ndarray]:
    """Collect the selected features and targets. Column 0 is the intercept; features start at 1."""

    def select_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (rows, columns), (_, values) = explode_list_array(
                batch["columns"]
            ), explode_list_array(batch["values"])
            hits, feature_idx = find_in_sorted(columns, feature_ids)
            sizes = np.bincount(rows[hits], minlength=len(batch))
            features = to_list_array(
                sizes, feature_idx.astype(np.int32) + 1
            ), to_list_array(sizes, values[hits])
            yield pa.record_batch([*batch.columns[:2], *features], batch.column_names)

    training_df = sample.select("lot", "target", "columns", "values")
    table = (
        training_df.mapInArrow(select_features, training_df.schema)
        .toArrow()
        .sort_by("lot")
    )
    num_rows = len(table) + 1
    intercept = np.arange(num_rows), np.zeros(num_rows, int), np.ones(num_rows)
    features = (
        *explode_list_array(table["columns"]),
        explode_list_array(table["values"])[1],
    )
    return (
        Features(*map(np.concatenate, zip(intercept, features))),
        table["target"].to_numpy(),
    )


def fit_logistic(
    sample: DataFrame,
    features_df: DataFrame,
    *,
    prior: float,
    ridge: float,
    lasso: float | None = None,
) -> LinearScorer:
    """Fit a logistic regression to ``target`` using the ``column`` ids listed in ``features_df``.

    An extra featureless example with target ``prior`` keeps the score well defined if the sample
    is empty or has only one class. With a ``lasso`` penalty, weights are sparse and non-negative.
    """
    feature_ids = np.sort(features_df.select("column").toArrow()["column"].to_numpy())
    (rows, columns, values), targets = _collect_training_data(sample, feature_ids)
    targets = np.append(targets, prior)
    is_penalised = np.arange(len(feature_ids) + 1) > 0
    l1_penalty = (lasso or 0.0) * is_penalised
    l2_penalty = ridge * is_penalised

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values)
        loss = np.logaddexp(0, logits).sum() - targets @ logits
        grad = np.bincount(
            columns, (sigmoid(logits) - targets)[rows] * values, len(weights)
        )
        return (
            loss + (l1_penalty + l2_penalty * weights / 2) @ weights,
            grad + l1_penalty + l2_penalty * weights,
        )

    hessian_diag = np.bincount(columns, values**2, len(is_penalised)) / 100 + ridge
    lower_bounds = np.where(is_penalised & (lasso is not None), 0.0, -np.inf)
    bias, *weights = _minimize(objective, lower_bounds, hessian_diag)
    nonzero_idx = np.flatnonzero(weights)
    return LinearScorer(feature_ids[nonzero_idx], np.array(weights)[nonzero_idx], bias)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    lower_bounds: np.ndarray,
    hessian_diag: np.ndarray,
    max_iterations: int = 300,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS from zero, projected onto ``lower_bounds``. ``hessian_diag`` is an estimate."""
    x = np.zeros(len(lower_bounds))
    history = deque(maxlen=8)
    loss, grad = objective(x)
    for _ in range(max_iterations):
        is_free = (x > lower_bounds) | (grad < 0)
        direction = is_free * _newton_step(is_free * grad, history, hessian_diag)
        for backtracks in range(40):
            new_x = np.maximum(x - direction / 2**backtracks, lower_bounds)
            new_loss, new_grad = objective(new_x)
            if new_loss <= loss + 1e-4 * min(grad @ (new_x - x), 0):
                break
        delta_x = new_x - x
        delta_grad = is_free * (new_grad - grad)
        improvement = loss - new_loss
        x, loss, grad = new_x, new_loss, new_grad
        if improvement <= tolerance * loss:
            if not history:
                break
            history.clear()
        elif delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
    return x


def _newton_step(
    grad: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply ``grad`` by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    alphas = []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ grad / (delta_x @ delta_grad))
        grad = grad - alphas[-1] * delta_grad
    step = grad / hessian_diag
    if history:
        delta_x, delta_grad = history[-1]
        step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / hessian_diag))
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step

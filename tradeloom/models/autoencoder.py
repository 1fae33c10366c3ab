"""A small non-linear autoencoder, trained with full-batch Levenberg-Marquardt.

Each step is one pass over the data, in which Spark aggregates the squared error, its gradient and its Gauss-Newton
Hessian. Only these aggregates leave the executors, and their size depends only on the network. Using the Hessian lets
a few dozen steps replace thousands of gradient descent steps (Hagan and Menhaj, 1994).
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, pandas_udf

from tradeloom.models.features import FEATURES, Scaling
from tradeloom.scratch import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Units per layer. The wide layers use leaky ReLU, which unlike tanh does not saturate in the long tails of
# trade volumes. The two-unit bottleneck and the output layer are linear.
_LAYER_SIZES = (len(FEATURES), 16, 2, 16, len(FEATURES))
_LAYER_USES_RELU = (True, False, True, False)
_LEAKY_RELU_SLOPE = 0.1

# One bit per ReLU unit.
_ACTIVATION_PATTERN_DTYPE = f"u{sum(compress(_LAYER_SIZES[1:], _LAYER_USES_RELU)) // 8}"

_ROWS_PER_BATCH = 1024
_BLOCKS_PER_BATCH = 256


@dataclass(frozen=True)
class Training:
    """Training settings.

    A network can get stuck in a poor local minimum, so ``starts`` random initializations are trained together for
    the first ``trial_steps`` steps, and only the one with the lowest loss continues.
    """

    starts: int = 6
    trial_steps: int = 8
    steps: int = 24
    seed: int = 0


DEFAULT_TRAINING = Training()


@dataclass(frozen=True)
class Autoencoder:
    """A trained autoencoder, stored as its flattened weights and input scaling.

    Volumes span many orders of magnitude, so inputs are transformed with asinh, which behaves like a log
    transform but supports zero and negative values.
    """

    scaling: Scaling
    weights: list[float]

    @classmethod
    def fit(
        cls, features_df: DataFrame, config: Training = DEFAULT_TRAINING
    ) -> "Autoencoder":
        """Train on all rows. The result depends on the seed; partitioning only affects floating-point rounding."""
        scaling = Scaling.fit(
            features_df.withColumns({name: asinh(name) for name in FEATURES})
        )
        scaled_df = features_df.select(*scaling.columns(asinh)).toDF(*FEATURES)
        optimizers = [
            _OptimizerState(_init_weights(config.seed + start))
            for start in range(config.starts)
        ]
        with cached(scaled_df):
            for step in range(1, config.steps + 1):
                candidates = [optimizer.propose() for optimizer in optimizers]
                for optimizer, weights, moments in zip(
                    optimizers,
                    candidates,
                    _aggregate_moments(scaled_df, candidates),
                    strict=True,
                ):
                    optimizer.consider(weights, moments)
                best = min(optimizers, key=lambda optimizer: optimizer.loss)
                optimizers = optimizers if step < config.trial_steps else [best]
                if best.loss == 0:
                    break
        return cls(scaling, best.weights.tolist())

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with each row's reconstruction error (Euclidean distance)."""
        weights = np.array(self.weights)

        @pandas_udf("double")
        def reconstruction_error(*columns: pd.Series) -> pd.Series:
            return pd.Series(
                _compute_reconstruction_errors(weights, np.column_stack(columns))
            )

        return features_df.withColumn(
            "score", reconstruction_error(*self.scaling.columns(asinh))
        )


@dataclass
class _OptimizerState:
    """Levenberg-Marquardt state for one initialization, holding the best weights so far.

    Damping increases after a rejected step, which shrinks the step size, and decreases after an accepted one.
    """

    weights: np.ndarray
    moments: np.ndarray | None = None
    loss: float = math.inf
    damping: float = 3.0

    def propose(self) -> np.ndarray:
        if self.moments is None:
            return self.weights
        hessian = self.moments[:-1, :-1]
        gradient = self.moments[:-1, -1]
        ridge = self.damping * hessian.diagonal().mean() * np.eye(len(gradient))
        return self.weights - np.linalg.solve(hessian + ridge, gradient)

    def consider(self, weights: np.ndarray, moments: np.ndarray) -> None:
        if moments[-1, -1] < self.loss:
            self.weights, self.moments, self.loss = weights, moments, moments[-1, -1]
            self.damping = max(self.damping / 3, 1e-6)
        else:
            self.damping *= 4


def _aggregate_moments(df: DataFrame, networks: Sequence[np.ndarray]) -> np.ndarray:
    """Sum :func:`_compute_moments` over all rows for each network.

    The matrices are symmetric, so only their upper triangles are shuffled.
    """
    size = len(networks[0]) + 1
    upper_mask = np.triu(np.ones((size, size), bool))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(networks), size, size))
        blocks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for block_group in batched(blocks, _BLOCKS_PER_BATCH):
            points = np.column_stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(block_group).columns
                ]
            )
            sums += [_compute_moments(weights, points) for weights in networks]
        values = sums[:, upper_mask].ravel()
        yield pa.record_batch(
            {"position": np.flatnonzero(values), "value": values[values != 0]}
        )

    totals = (
        df.mapInArrow(aggregate_partition, "position long, value double")
        .groupBy("position")
        .sum("value")
        .toArrow()
    )
    moments = np.zeros((len(networks), size, size))
    positions, values = (column.to_numpy() for column in totals.columns)
    moments[:, upper_mask] = np.bincount(
        positions, values, len(networks) * upper_mask.sum()
    ).reshape(len(networks), -1)
    return moments + np.triu(moments, 1).transpose(0, 2, 1)


def _init_weights(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in pairwise(_LAYER_SIZES):
        params += [
            rng.normal(0, math.sqrt(2 / (fan_in + fan_out)), fan_in * fan_out),
            np.zeros(fan_out),
        ]
    return np.concatenate(params)


def _unpack_layers(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views into the flattened weights."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(_LAYER_SIZES):
        block = weights[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def _compute_activations(weights: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    activations = [points]
    for (matrix, bias), uses_relu in zip(
        _unpack_layers(weights), _LAYER_USES_RELU, strict=True
    ):
        linear = activations[-1] @ matrix + bias
        activations.append(
            np.maximum(linear, _LEAKY_RELU_SLOPE * linear) if uses_relu else linear
        )
    return activations


def _compute_reconstruction_errors(
    weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return np.linalg.norm(_compute_activations(weights, points)[-1] - points, axis=1)


def _compute_moments(weights: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``[J | r]``, the output Jacobian with respect to the weights and the residuals.

    The Jacobian is computed by backpropagation. The last entry of the result is the squared error, the rest of the
    last column is half its gradient, and the top-left block is the Gauss-Newton Hessian ``J.T @ J``.
    """
    inputs, bias_scales, masks = _build_coreset(weights, points)
    activations, activation_grads = [inputs], []
    for (matrix, bias), uses_relu in zip(
        _unpack_layers(weights), _LAYER_USES_RELU, strict=True
    ):
        activation_grads.append(
            np.where(masks.pop(0), 1.0, _LEAKY_RELU_SLOPE)
            if uses_relu
            else np.ones_like(bias_scales)
        )
        activations.append(
            (activations[-1] @ matrix + bias_scales * bias) * activation_grads[-1]
        )
    num_rows, num_features = inputs.shape
    grads = np.broadcast_to(
        np.eye(num_features), (num_rows, num_features, num_features)
    )
    blocks = [(activations[-1] - inputs)[:, :, None]]
    for index, (matrix, _) in reversed(list(enumerate(_unpack_layers(weights)))):
        grads = grads * activation_grads[index][:, None]
        layer_inputs = np.hstack([activations[index], bias_scales])
        blocks.insert(
            0,
            (layer_inputs[:, None, :, None] * grads[:, :, None]).reshape(
                num_rows, num_features, -1
            ),
        )
        grads = grads @ matrix.T
    augmented_jacobian = np.concatenate(blocks, axis=2).reshape(
        num_rows * num_features, -1
    )
    return augmented_jacobian.T @ augmented_jacobian


def _build_coreset(
    weights: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the inputs, bias scales and activation masks of a coreset with the same moments as ``points``.

    Points with the same activation pattern form a region in which the residuals and Jacobian are linear in the input.
    The moments thus depend only on the region's count, mean and scatter matrix, so its points can be replaced by its
    scaled mean and principal axes.
    """
    blocks = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    patterns = np.concatenate(
        [
            np.packbits(np.hstack(_compute_activation_masks(weights, block)))
            for block in blocks
        ]
    )
    _, first_indices, regions, counts = np.unique(
        patterns.view(_ACTIVATION_PATTERN_DTYPE),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    num_features = points.shape[1]
    means = (
        np.column_stack([np.bincount(regions, column) for column in points.T])
        / counts[:, None]
    )
    centered = [
        column - mean[regions] for column, mean in zip(points.T, means.T, strict=True)
    ]
    scatters = np.column_stack(
        [np.bincount(regions, left * right) for left in centered for right in centered]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(scatters).reshape(-1, num_features, num_features)
    )

    scales = np.sqrt(np.column_stack([counts, eigenvalues.clip(0)]))
    inputs = (
        np.concatenate([means[:, None], eigenvectors.transpose(0, 2, 1)], axis=1)
        * scales[:, :, None]
    )
    bias_scales = scales * (np.arange(num_features + 1) == 0)
    masks = [
        mask.repeat(num_features + 1, axis=0)
        for mask in _compute_activation_masks(weights, points[first_indices])
    ]
    return inputs.reshape(-1, num_features), bias_scales.reshape(-1, 1), masks


def _compute_activation_masks(
    weights: np.ndarray, points: np.ndarray
) -> list[np.ndarray]:
    return [
        activations > 0
        for activations in compress(
            _compute_activations(weights, points)[1:], _LAYER_USES_RELU
        )
    ]

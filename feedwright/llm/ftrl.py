"""Sparse logistic regression with FTRL-Proximal (McMahan et al., KDD 2013), trained in shards.

In each epoch, every shard runs online updates over its own examples, starting from a shared state. The
per-shard deltas are then averaged into that state. The state has a fixed size, and only its aggregated
deltas are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import flatten_list_array, lengths_to_offsets
from feedwright.workspace import cached

FEATURE_BITS = 18
BIAS_INDEX = 1 << FEATURE_BITS
SHARD_EXAMPLES = 2000


def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit feature hashes to indices into the weight vector."""
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)


def predict_probabilities(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Score examples from their flattened ``features``, using each example's scale as the value of all its features."""
    example_indices = np.repeat(np.arange(len(lengths)), lengths)
    weight_sums = np.bincount(example_indices, weights[features], len(lengths))
    return 0.5 + 0.5 * np.tanh(0.5 * (weights[BIAS_INDEX] + scales * weight_sums))


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal trainer with its hyperparameters: learning rate, regularization and iteration counts."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-3
    epochs: int = 3
    passes: int = 3
    batch: int = 8
    shard_examples: int = SHARD_EXAMPLES

    def fit(self, examples: DataFrame, expected_rows: int) -> np.ndarray:
        """Train on rows of ``label`` (0 to 1), ``features`` and ``scale``, and return the weights with the bias last.

        Shard assignment and ordering depend only on the examples, so training is reproducible.
        If there are no examples, all weights are 0.
        """
        n_shards = max(1, -(-expected_rows // self.shard_examples))
        sharded = examples.selectExpr(
            "label", "features", "scale", "xxhash64(features, label) AS draw"
        )
        sharded = sharded.selectExpr(
            "*", f"pmod(draw, {n_shards}) AS shard"
        ).repartition(n_shards, "shard")
        z = np.zeros(BIAS_INDEX + 1)
        n = np.zeros(BIAS_INDEX + 1)
        with cached(sharded):
            for _ in range(self.epochs):
                deltas = self._train_epoch(sharded, z, n)
                updated_ids = deltas["feature"].to_numpy()
                z[updated_ids] += deltas["z"].to_numpy() / n_shards
                n[updated_ids] += deltas["n"].to_numpy() / n_shards
        return self._weights(z, n)

    def _train_epoch(
        self, sharded: DataFrame, z: np.ndarray, n: np.ndarray
    ) -> pa.Table:
        broadcast_state = sharded.sparkSession.sparkContext.broadcast((z, n))

        def train_shard(shard: pa.Table) -> pa.Table:
            z0, n0 = broadcast_state.value
            z1, n1 = self._descend(shard.sort_by("draw"), z0.copy(), n0.copy())
            updated_ids = np.flatnonzero(n1 != n0).astype(np.int32)
            return pa.table(
                {
                    "feature": updated_ids,
                    "z": (z1 - z0)[updated_ids],
                    "n": (n1 - n0)[updated_ids],
                }
            )

        deltas = sharded.groupBy("shard").applyInArrow(
            train_shard, "feature INT, z DOUBLE, n DOUBLE"
        )
        return (
            deltas.groupBy("feature")
            .agg(*named_columns(z="sum(z)", n="sum(n)"))
            .toArrow()
        )

    def _descend(
        self, shard: pa.Table, z: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features, lengths = flatten_list_array(shard["features"].combine_chunks())
        labels = shard["label"].to_numpy()
        scales = shard["scale"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        weights = self._weights(z, n)
        for batch_start in [*range(0, len(labels), self.batch)] * self.passes:
            rows = slice(batch_start, min(batch_start + self.batch, len(labels)))
            batch_features = features[offsets[rows.start] : offsets[rows.stop]]
            errors = (
                predict_probabilities(
                    weights, batch_features, lengths[rows], scales[rows]
                )
                - labels[rows]
            )
            active_ids, inverse = np.unique(
                np.append(batch_features, BIAS_INDEX), return_inverse=True
            )
            gradient = np.bincount(
                inverse,
                np.append(
                    np.repeat(errors * scales[rows], lengths[rows]), errors.sum()
                ),
            )
            squared_grad_sum = n[active_ids] + gradient**2
            z[active_ids] += (
                gradient
                - (np.sqrt(squared_grad_sum) - np.sqrt(n[active_ids]))
                / self.alpha
                * weights[active_ids]
            )
            n[active_ids] = squared_grad_sum
            weights[active_ids] = self._weights(z[active_ids], squared_grad_sum)
        return z, n

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

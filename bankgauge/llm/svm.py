"""A linear support vector machine trained by dual coordinate descent (Hsieh et al., 2008)."""

import warnings
from collections.abc import Sequence

import numpy as np

# The (indices, values) of a vector's non-zero entries.
SparseVector = tuple[np.ndarray, np.ndarray]

TOLERANCE = 0.05
MAX_EPOCHS = 200


def fit_svm(
    positives: Sequence[SparseVector],
    negatives: Sequence[SparseVector],
    num_features: int,
    cost: float,
    seed: int,
) -> np.ndarray:
    """Return the weights that minimise the class-balanced squared hinge loss, with no bias term."""
    vectors = [*positives, *negatives]
    class_counts = [len(positives), len(negatives)]
    labels = np.repeat([1.0, -1.0], class_counts).tolist()
    reg_diag = (np.repeat(class_counts, class_counts) / (cost * len(vectors))).tolist()
    hessian_diag = [
        float(values @ values) + reg for (_, values), reg in zip(vectors, reg_diag)
    ]

    rng = np.random.default_rng(seed)
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(vectors)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            active_weights = weights.take(indices)
            gradient = (
                labels[i] * float(active_weights @ values) - 1 + reg_diag[i] * duals[i]
            )
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                weights[indices] = active_weights + step * labels[i] * values
                duals[i] += step
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < TOLERANCE:
            return weights
    warnings.warn(f"A support vector machine has not converged in {MAX_EPOCHS} epochs")
    return weights

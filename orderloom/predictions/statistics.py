"""Driver-side linear algebra on small aggregation results."""

import numpy as np

_MIN_VARIANCE = 1e-3


def stable_inverse(covariance: np.ndarray) -> np.ndarray:
    """Invert a covariance matrix, even if constant or missing values make it singular."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors / np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T

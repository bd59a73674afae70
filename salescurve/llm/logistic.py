"""Conversions between probabilities and log odds."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability) - np.log1p(-probability)

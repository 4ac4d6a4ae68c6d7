"""Hashed character features and a small logistic model, shared by the text classifiers."""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20


def trigram_counts(text: bytes | None, bits: int) -> np.ndarray:
    """How often each of 2**bits slots is hit by the text's runs of three bytes."""
    counts = np.zeros(1 << bits, np.int64)
    data = np.frombuffer(text or b"", np.uint8)
    for at in range(0, len(data) - 2, PIECE):
        part = data[at:at + PIECE + 2].astype(np.uint32)
        codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(codes * np.uint32(2654435761) >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model for targets between 0 and 1, by gradient steps with adaptive rates."""
    weights = np.zeros(features.shape[1] + 1, features.dtype)  # one type throughout, so that no step copies the features
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30))) - target
        error = error.astype(features.dtype)
        slope = np.append(features.T @ error / len(target) + penalty * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(features.dtype)
    return weights[:-1], float(weights[-1])

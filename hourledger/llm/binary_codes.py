"""Binary quantization of unit vectors, with unbiased inner product estimates.

Each vector is randomly rotated and stored as sign bits plus a correction factor: its inner product
with the normalized sign vector. Dividing the normalized sign vector by that factor gives an
unbiased estimate of the vector, and the factor also determines the estimation error (Gao and Long,
"RaBitQ", 2024). Vectors quantized with independent rotations have independent errors, so the inner
product of their estimates is also unbiased and requires neither original vector.
"""

from __future__ import annotations

import math

import numpy as np

# Minimum code length. Above this, codes use one bit per dimension.
MIN_BITS = 256


def random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Sample a uniformly random rotation matrix that maps vectors into the code space."""
    q, r = np.linalg.qr(rng.standard_normal((max(dimensions, MIN_BITS), dimensions)))
    return (q * np.sign(np.diag(r))).T


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize(
    unit_vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each unit vector."""
    rotated = unit_vectors @ rotation
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def estimate_vectors(
    codes: np.ndarray, factors: np.ndarray, rotation: np.ndarray
) -> np.ndarray:
    """Reconstruct an unbiased estimate of each vector from its binary code."""
    num_bits = rotation.shape[1]
    signs = np.unpackbits(codes, axis=1, count=num_bits) * 2.0 - 1
    return signs @ rotation.T / (factors[:, None] * math.sqrt(num_bits))


def inner_product_stddev(
    factors: np.ndarray, other_factor: float, rotation: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the standard deviation of each inner product estimate at a given cosine similarity."""
    dimensions, num_bits = rotation.shape
    var, other_var = (
        np.maximum(f**-2.0 - 1, 0) / (num_bits - 1) for f in (factors, other_factor)
    )
    return np.sqrt(
        (var + other_var) * (1 - cosine**2) + var * other_var * (dimensions - 1)
    )

"""Vector helpers: matrix conversion and 4-bit quantised sketches that prune candidate pairs without false negatives."""

import math

import numpy as np
import pyarrow as pa

SKETCH_SCHEMA = "sketch binary, blur tinyint"

_QUANTIZATION_STEPS = 7
_ROUNDING_DEGREES = 0.1


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarity_matrix(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def sketched(vectors: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each finite, non-zero vector's quantised sketch and angular error (``blur``) in degrees, rounded up."""
    dimensions = vectors.value_lengths().to_numpy()
    sketches = np.empty(len(vectors), object)
    angular_errors = np.empty(len(vectors), np.int8)
    for dim in np.unique(dimensions):
        matrix = as_matrix(vectors.filter(dimensions == dim))
        quantized = np.rint(
            _QUANTIZATION_STEPS * matrix / np.abs(matrix).max(axis=1, keepdims=True)
        )
        cosine = (
            (matrix * quantized).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(quantized, axis=1)
        )
        angular_errors[dimensions == dim] = np.ceil(
            np.degrees(np.arccos(np.minimum(cosine, 1))) + _ROUNDING_DEGREES
        )
        nibbles = (
            np.pad(quantized, [(0, 0), (0, dim % 2)]) + _QUANTIZATION_STEPS
        ).astype(np.uint8)
        sketches[dimensions == dim] = np.array(
            list(map(bytes, nibbles[:, ::2] << 4 | nibbles[:, 1::2])), object
        )
    return pa.array(sketches, pa.binary()), angular_errors


def candidate_pair_mask(
    sketches: pa.Array, angular_errors: pa.Array, min_cosine: float
) -> np.ndarray:
    """Given sketches of equal-length vectors, return a mask of pairs whose cosine similarity may reach ``min_cosine``.

    By the triangle inequality, the angle between two sketches exceeds the angle between their vectors by at most the
    sum of their angular errors.
    """
    packed = np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(sketches), -1)
    quantized = (
        np.hstack([packed >> 4, packed & 15]).astype(float) - _QUANTIZATION_STEPS
    )
    threshold_by_error = (
        np.cos(np.minimum(math.acos(min_cosine) + np.radians(np.arange(256)), math.pi))
        - 1e-12
    )
    error_degrees = angular_errors.to_numpy().astype(np.uint8)
    return (
        cosine_similarity_matrix(quantized)
        >= threshold_by_error[error_degrees[:, None] + error_degrees]
    )

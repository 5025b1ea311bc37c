"""Deterministic integer hashing for NumPy arrays."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function that uses the SplitMix64 constants."""
    mixed = (values.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)

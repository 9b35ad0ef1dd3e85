"""Save and load a small model's weights as one NumPy archive. Pickles are disallowed, so loading runs no code."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from claimstrata.sources.filesystem import Location


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the named arrays to a new file.

    Raises:
        FileExistsError: The path already exists.
    """
    target = Location(spark, path)
    buffer = io.BytesIO()
    if target.exists():
        raise FileExistsError(f"{path} exists already.")
    np.savez_compressed(buffer, **arrays)
    target.write_bytes(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`, keyed by name."""
    return dict(
        np.load(io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False)
    )

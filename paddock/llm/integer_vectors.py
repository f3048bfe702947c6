"""Vectors as whole numbers, so that clustering adds up the same in any order of rows and tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this size, so that squared distances of 64 components fit a 64-bit integer.
LARGEST = 1 << 27


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x, as an array of BIGINT; a component beyond LARGEST stops the job."""
    def scaled(x: Column) -> Column:
        value = x.cast("double") * scale
        return F.when(F.abs(value) < LARGEST, F.floor(value)).otherwise(
            F.raise_error(F.lit(f"a vector component times {scale} is beyond {LARGEST}")))
    return F.transform(vector, scaled)


def usable_vectors(rows: DataFrame, vector: str, dimensions: int) -> DataFrame:
    """The rows whose vector has ``dimensions`` components, all of them finite numbers."""
    finite = F.forall(rows[vector], lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return rows.where((F.size(rows[vector]) == dimensions) & finite)


def matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """A column of equally long vectors as one matrix of 64-bit integers."""
    if len(vectors) == 0:
        return np.empty((0, dimensions), dtype=np.int64)
    return np.stack(vectors.to_numpy()).astype(np.int64, copy=False)

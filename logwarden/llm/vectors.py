"""Reading vectors out of array columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def matrix(vectors: pd.Series, dtype=np.float64) -> np.ndarray:
    """One row per vector; all must have the same length."""
    return np.stack([np.asarray(v, dtype) for v in vectors])


def groups_for(df: DataFrame, rows: int) -> int:
    """How many groups of about ``rows`` rows each ``df`` makes, 1 at least."""
    return max(1, -(-df.count() // rows))

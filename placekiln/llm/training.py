"""What the text classifiers share: bounded training samples, held-out rows, calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``divisor``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(0))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones each time: those whose hashed key is lowest."""
    order = F.xxhash64(key)
    last = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(order <= F.lit(last)) if last is not None else df.limit(0)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``logits`` (row by class) under which the held-out ``labels`` are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])

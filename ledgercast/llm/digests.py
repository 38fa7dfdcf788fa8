"""Short locality-sensitive digests of texts.

The byte triplets of a text are hashed into buckets. A digest holds, for each
bucket, the quartile that its count lies in, and the text's length on a
logarithmic scale. Similar texts have similar digests; the difference between
two digests has a fixed bound, which makes it a likeness between 0 and 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 512
LENGTH_WEIGHT = 8  # what a length of another power of two counts, in quartile steps
LENGTH_STEPS = 8  # lengths count as different up to so many powers of two
ROWS_AT_ONCE = 1024


def digest(text: str | None) -> str:
    """Hex digits: one byte for the length, then two bits for each bucket. A null text counts as an empty one."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    triplets = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else data[:0]
    hashes = (triplets * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(hashes, minlength=BUCKETS)
    quartiles = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = int(np.log2(len(data) + 1) * 8)  # eighths of a power of two
    return bytes([min(length, 255)]).hex() + packed.astype(np.uint8).tobytes().hex()


@pandas_udf(StringType())
def digests(texts: pd.Series) -> pd.Series:
    return pd.Series([digest(text) for text in texts], dtype=object)


def _unpacked(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(values)), np.uint8).reshape(len(values), -1)
    codes = np.stack([raw[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], axis=2)
    return raw[:, 0].astype(np.int64), codes.reshape(len(values), -1).astype(np.int16)


def likenesses(a: pd.Series, b: pd.Series) -> np.ndarray:
    """1 for equal digests, down to 0 for the largest possible difference."""
    out = []
    for at in range(0, len(a), ROWS_AT_ONCE):
        (length_a, codes_a), (length_b, codes_b) = (_unpacked(x.iloc[at : at + ROWS_AT_ONCE]) for x in (a, b))
        steps = np.abs(codes_a - codes_b).sum(axis=1)
        lengths = np.minimum(np.abs(length_a - length_b) / 8, LENGTH_STEPS) * LENGTH_WEIGHT
        out.append(1 - (steps + lengths) / (3 * BUCKETS + LENGTH_STEPS * LENGTH_WEIGHT))
    return np.concatenate(out) if out else np.zeros(0)


@pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    both = a.notna() & b.notna()
    out = pd.Series(np.nan, index=a.index, dtype="float64")
    out[both] = likenesses(a[both], b[both])
    return out


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two digests between 0 and 1; null if one is null."""
    return _likeness(a, b)

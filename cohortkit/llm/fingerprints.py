"""Document fingerprints that stay alike when a text changes a little.

Byte triplets are hashed into buckets and counted.  The digest holds, for each bucket, the
quarter of all buckets its count falls in, and the length of the text on a logarithmic
scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

BUCKETS = 512
SLICE = 1 << 20            # bytes hashed at a time
UNRELATED = 1.25           # mean difference of two independent quarters


def _counts(text: bytes) -> np.ndarray:
    total = np.zeros(BUCKETS, np.int64)
    for k in range(0, max(len(text) - 2, 0), SLICE):
        b = np.frombuffer(text[k : k + SLICE + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        total += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return total


def digest(text: str | None) -> str:
    """The fingerprint of a text as hex digits; NULL counts as empty."""
    data = (text or "").encode()
    counts = _counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarters = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return bytes([length, *(quarters << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)]).hex()


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Difference of fingerprints given as rows of bytes: 0 for equal ones, 1 at most.

    The mean difference of the buckets' quarters, in parts of what two unrelated texts
    differ by, plus a sixteenth for each eighth of a doubling in length.
    """
    quarters = lambda x: (x[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).astype(np.int8)
    apart = np.abs(quarters(a) - quarters(b)).mean(axis=(1, 2)) / UNRELATED
    return np.minimum(1.0, apart + np.abs(a[:, 0].astype(int) - b[:, 0]) / 128)


def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(digest)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    both = a.notna() & b.notna()
    out = pd.Series(np.nan, index=a.index, dtype="float64")
    if both.any():
        rows = [np.frombuffer(bytes.fromhex("".join(x[both])), np.uint8).reshape(int(both.sum()), -1) for x in (a, b)]
        out[both] = 1 - difference(*rows)
    return out


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column.  Equal texts have equal fingerprints; NULL and
    empty texts share one."""
    return pandas_udf(_fingerprint, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1 for equal ones; NULL if either is."""
    return pandas_udf(_likeness, "double")(a, b)

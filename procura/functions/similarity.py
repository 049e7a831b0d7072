"""String similarity kernels, applied to batches of distinct value pairs.

Both measures are ratios ``2 * matched / (len(a) + len(b))`` over characters:

* ``sequence_ratio`` counts characters in matching blocks: the longest common
  block (earliest in ``a``, then earliest in ``b``) and, recursively, the
  blocks left and right of it.  It is asymmetric, so the new value comes first.
* ``lcs_ratio`` counts the longest common subsequence, computed with a
  bit-parallel scan that keeps one machine word per 64 characters of ``a``.

Two empty strings score 1; a null on either side scores 0.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code to Python workers with the task, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sequence_ratio_value(a: str | None, b: str | None) -> float:
    if a is None or b is None:
        return 0.0
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(b) < len(a):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def lcs_ratio_value(a: str | None, b: str | None) -> float:
    if a is None or b is None:
        return 0.0
    total = len(a) + len(b)
    if total == 0:
        return 1.0
    return 2.0 * lcs_length(a, b) / total


@F.pandas_udf(T.DoubleType())
def sequence_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([sequence_ratio_value(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def lcs_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_ratio_value(x, y) for x, y in zip(a, b)], dtype="float64")

"""A fixed-size filter of 64-bit keys, to drop rows before a shuffle that can find no partner.

The filter holds one bit per slot, whatever the number of keys, so what Spark
gathers and broadcasts never outgrows ``2 ** BITS`` bits.  It may let a foreign
key pass, never hold a member back; a join on the full keys decides afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 27 bits are 16 MB, gathered as at most 2 ** 21 rows.
BITS = 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of all values of the one 64-bit column of ``keys``, as 64-bit cells."""
    (name,) = keys.columns
    slot = F.col(name).bitwiseAND(F.lit((1 << BITS) - 1))
    cells = (keys.select(F.shiftright(slot, 6).cast("int").alias("cell"),
                         F.expr(f"shiftleft(1L, cast({name} & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (unsigned) may be a member."""
    slot = keys & np.uint64((1 << BITS) - 1)
    return (cells[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

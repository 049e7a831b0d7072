"""Unicode folding that the JVM's built-in functions do not offer."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def fold_name_value(s: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case, collapse white space, trim."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.lower()).strip()


@F.pandas_udf(T.StringType())
def fold_name(s: pd.Series) -> pd.Series:
    return s.map(fold_name_value, na_action="ignore")

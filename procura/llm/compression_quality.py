"""Document quality from how well two zstandard dictionaries compress a text.

One dictionary is trained on texts labelled good, one on texts labelled bad.  A
text shrinks more with the dictionary of its own kind, so the difference of its
two compressed sizes, divided by its length, tells the kinds apart.  Texts are
compressed in blocks, each anew from the dictionary; otherwise a long text would
soon be compressed from its own beginning, and the dictionaries would not matter.
A logistic curve, fitted on labelled texts that trained no dictionary, turns the
difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
LEVEL = 3


@dataclass
class CompressionClassifier:
    """Two dictionaries and a logistic curve over the compressed-size difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes the text, per byte (0 for null and empty texts)."""
        if self._compressors is None:
            self._compressors = [zstandard.ZstdCompressor(
                dict_data=_ready(d), write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]
        data = (text or "").encode()
        if not data:
            return 0.0
        good, bad = (sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK))
                     for c in self._compressors)
        return (bad - good) / len(data)

    def score(self, texts) -> np.ndarray:
        """Probability that each text is good."""
        d = np.array([self.difference(t) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * d + self.offset, -500, 500)))


def _ready(raw: bytes) -> zstandard.ZstdCompressionDict:
    out = zstandard.ZstdCompressionDict(raw)
    out.precompute_compress(level=LEVEL)
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty on the slope."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - [ridge * len(y) * w[0], 0]
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag([ridge * len(y), 0])
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return w[0] / scale, w[1]


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "good",
          per_class: int = 2000, max_chars: int = 8000, dictionary_bytes: int = 65536) -> CompressionClassifier:
    """Fit on a bounded sample of the rows of ``df`` that have a label (1 good, 0 bad) in ``labels``.

    At most ``per_class`` different texts of each label are used, taken in the order of a hash of the
    text, and at most ``max_chars`` characters of each.  The bounds hold for fitting only.  Only hashes
    are joined and sorted; texts are fetched once they are chosen.  Half of the sample trains the
    dictionaries, the other half the curve, weighted so that it gives the shares of the two labels in all
    labelled rows.  Rows without a text or label are ignored.  If no text of one label is left, nothing
    tells texts apart, and every text scores the share of good ones among the labels, counting one more of each.
    """
    keys = df.where(F.col(text_col) != "").select(id_col, F.xxhash64(text_col).alias("key"))
    labelled = keys.join(labels.select(id_col, F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)"), id_col)
    counts = labelled.groupBy("good", "key").agg(F.count(F.lit(1)).alias("n"))
    shares = {r.good: r.n for r in counts.groupBy("good").agg(F.sum("n").alias("n")).collect()}
    if set(shares) != {0, 1}:
        return CompressionClassifier(b"\n" * 8, b"\n" * 8, 0.0, float(np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1))))
    chosen = [(k, r.key) for k in (0, 1) for r in counts.where(F.col("good") == k).orderBy("key").limit(per_class).select("key").collect()]
    wanted = F.broadcast(df.sparkSession.createDataFrame([(key,) for key in sorted({key for _, key in chosen})], "key long"))
    start = F.substring(text_col, 1, max_chars).alias("text")
    texts = {r.key: r.text for r in df.select(F.xxhash64(text_col).alias("key"), start).join(wanted, "key")
             .groupBy("key").agg(F.min("text").alias("text")).collect()}
    sample = {k: [texts[key] for label, key in chosen if label == k] for k in (0, 1)}
    model = CompressionClassifier(*(_dictionary(sample[k][::2], dictionary_bytes) for k in (1, 0)))
    held = {k: sample[k][1::2] or sample[k] for k in (0, 1)}
    x = np.array([model.difference(t) for k in (0, 1) for t in held[k]])
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    model.slope, model.offset = _fit_curve(x, y)
    model.offset += float(np.log(shares[1] / shares[0]) - np.log(len(held[1]) / len(held[0])))
    return model


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts' own last bytes where there are too few to train one."""
    blocks = [b[i:i + BLOCK] for b in (t.encode() for t in texts) for i in range(0, len(b), BLOCK)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 4), blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:] or b"\n" * 8


def quality_column(df: DataFrame, model: CompressionClassifier):
    """A column function ``score(text)``, a probability from 0 to 1, for use on ``df``'s session."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score

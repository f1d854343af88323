"""Quality classifier that compares how well a text compresses with two dictionaries.

One zstandard dictionary is made of good labelled texts, the other of bad ones. A text is compressed
with both; the difference of the two sizes, normalised by their sum, says which side it resembles,
and a logistic calibration over that difference and the compression ratio turns it into a
probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 3
CHUNK = 4096  # a text is compressed in pieces of this size, so the dictionary counts as much at its end as at its start


@dataclass(frozen=True)
class CompressionModel:
    """Two raw-content dictionaries and the calibration: feature means, scales and logistic weights."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=d, level=LEVEL, write_content_size=False, write_dict_id=False)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: (good size - bad size) / (good size + bad size), and the log of compressed over raw size."""
    sides = [_compressor(c) if c else zstandard.ZstdCompressor(level=LEVEL) for c in (good, bad)]
    out = np.empty((len(texts), 2))
    for i, t in enumerate(texts):
        g, b = (sum(len(c.compress(t[p:p + CHUNK])) for p in range(0, len(t), CHUNK)) for c in sides)
        out[i] = (g - b) / (g + b + 1), np.log((g + b + 8) / (2 * len(t) + 8))
    return out


def _expand(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    q = np.clip((x - mean) / scale, -6, 6)
    return np.c_[np.ones(len(q)), q, q ** 2, q[:, 0] * q[:, 1]]


MAX_ROWS = 6000  # labelled rows of each label that a model is fitted on


def sample(labels: DataFrame, label: str, order: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """At most `max_rows` rows of each label (0 bad, 1 good), those that `fit` would choose by the hash of `order`.

    Choosing before texts are joined keeps the texts of all other rows where they are.
    """
    good, bad = (labels.where(F.col(label) == y).orderBy(F.xxhash64(order)).limit(max_rows) for y in (1, 0))
    return good.unionByName(bad)


def fit(labelled: DataFrame, text: str = "text", label: str = "label", order: str = "doc_id",
        max_rows: int = MAX_ROWS, dictionary_bytes: int = 400_000, bytes_per_text: int = 1000) -> CompressionModel:
    """Fit on about `max_rows` labelled rows of each label (0 bad, 1 good), those with the least hash of `order`.

    The dictionaries hold the ends of the first few hundred texts of each label, half of them at most. The sample's whole texts are compressed by tasks; only
    the dictionaries and two numbers a text reach the driver. Rows with a null text or label are left out. With one
    label missing, every text scores that label's share. The score follows the labels' shares in the sample.
    """
    rows = labelled.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias("t"), F.col(label).cast("int").alias("y"), F.xxhash64(order).alias("o")).where("y IN (0, 1)")
    used = dictionary_bytes // bytes_per_text + 1
    hashes = [[r.o for r in rows.where(F.col("y") == y).select("o").orderBy("o").limit(max_rows).collect()] for y in (1, 0)]
    # texts whose ends are in a dictionary look closer to it than new ones do, so the others calibrate the score
    upto = lambda h, n: F.col("o") <= F.lit(h[:n][-1]) if h[:n] else F.lit(False)
    first = [upto(h, min(used, -(-len(h) // 2))) for h in hashes]
    rest = [upto(h, max_rows) & (~f if len(h) > 1 else F.lit(True)) for h, f in zip(hashes, first, strict=True)]
    of_side = lambda good, bad: F.when(F.col("y") == 1, good).otherwise(bad)
    ends = rows.where(of_side(*first)).select("y", "o", F.substring("t", F.greatest(F.length("t") - bytes_per_text, F.lit(0)) + 1, F.lit(bytes_per_text)).alias("end")).orderBy("o", "end").collect()
    good, bad = (b"\n".join(bytes(r.end) for r in ends if r.y == y)[-dictionary_bytes:] for y in (1, 0))

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            yield pd.Series(list(_features([bytes(t) for t in b], good, bad)))

    found = rows.where(of_side(*rest)).select("y", "o", features("t").alias("x")).orderBy("o", "x").collect()
    x, y = np.array([r.x for r in found], float).reshape(-1, 2), np.array([r.y for r in found], float)
    mean, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(2), np.ones(2))
    share = [(y == 1).sum(), (y == 0).sum()]
    a, w = _expand(x, mean, scale), np.zeros(6)
    if min(share) == 0:
        w[0] = 4.0 if share[0] else -4.0
        return CompressionModel(good, bad, mean, scale, w)
    for _ in range(100):  # Newton steps of bounded length on the ridge-penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.eye(6), a.T @ (y - p) - w)
        w = w + step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return CompressionModel(good, bad, mean, scale, w)


def score(docs: DataFrame, model: CompressionModel, text: str = "text", column: str = "score") -> DataFrame:
    """`docs` with `column`, the probability (0 to 1) that the text is good; a null text counts as empty.

    A column of that name that `docs` already has is replaced. One pass, no shuffle.
    """
    kept = docs.drop(column) if column != text else docs
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            x = _expand(_features([bytes(t) for t in b], model.good, model.bad), model.mean, model.scale)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return kept.withColumn(column, probability(raw))

"""Importance resampling towards a target distribution: documents that read like the target texts are drawn more often.

Every run of one to three words is hashed into a bucket. A bucket's gain is the logarithm of its share in
the target texts over its share in the corpus, and a document's weight the sum of its gains. Adding
Gumbel noise to the weights and taking the highest sums draws without replacement, in proportion to the
weights. The scores are ranked by parallel sorting with regular sampling: every task sorts its run, samples
taken from the runs at regular distances give the splitters, each segment between two splitters is merged
by one task, and the segments' counts turn places within segments into exact ranks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

_LONGEST = 3
_SEGMENT = 1 << 20
_BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_LOWERED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_runs(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The lower-cased words of a text, about a megabyte at a time, each after the last two words before it and their number."""
    at, carry = 0, []
    while at < len(text):
        cut = _BREAK.search(text, at + _SEGMENT)
        end = cut.start() if cut else len(text)
        words = carry + text[at:end].translate(_LOWERED).split(b" ")
        words = [w for w in words if w]
        yield words, len(carry)
        carry, at = words[max(0, len(words) - _LONGEST + 1):], end


def feature_buckets(text: bytes, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words, repeats included; a checksum goes on from that of the run one word shorter."""
    for words, before in word_runs(text):
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        # runs that end among the words carried over were counted with them
        new = one[before:] + two[max(0, before - 1):] + three[max(0, before - 2):]
        yield np.array(new, np.int64) % buckets


def feature_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts lie in each bucket. Every task sends one sum a bucket."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in batch["text"]:
                for found in feature_buckets(t, buckets):
                    total += np.bincount(found, minlength=buckets)
        hit = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": hit, "n": total[hit]})

    raw = texts.select(F.col(text).cast("binary").alias("text")).dropna()
    out = np.zeros(buckets, np.int64)
    for r in raw.mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one feature added to each, rounded down."""
    n, total, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (total + n) / ((s + 1.0) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the id only, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, doc_id: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score) of every row; a null or wordless text has no features and weight 0.

    Rows without an id draw their noise as if the id were the text 'null'.
    """
    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, t in zip(batch["id"], batch["text"], strict=True):
                found = list(feature_buckets(t, len(gain)))
                n, weight = sum(map(len, found)), sum(int(gain[f].sum()) for f in found)
                # n words have 3 n - 3 runs, from two words on
                rows.append((n, n if n < 2 else n // 3 + 1, weight, weight + noise(name, seed)))
            out = pd.DataFrame(rows, columns=["n_features", "n_words", "weight", "score"], dtype="int64")
            yield pd.concat([batch["name"], out], axis=1)

    # ids travel as text, as a column of numbers with nulls would lose digits
    name = F.col(doc_id).cast("string")
    rows = docs.select(name.alias("name"), F.coalesce(name, F.lit("null")).alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    out = rows.mapInPandas(judged, "name string, n_features long, n_words long, weight long, score long")
    return out.select(F.col("name").cast(docs.schema[doc_id].dataType).alias("doc_id"), "n_features", "n_words", "weight", "score")


def ranked(rows: DataFrame, order: list[str], rows_per_segment: int = 500_000) -> DataFrame:
    """`rows` with `rank`, 1, 2, 3 and so on by the columns of `order` (numbers or texts), ascending, nulls first.

    Rows equal in these columns get neighbouring ranks, in the order in which the tasks hold them, and can fall
    into different segments, so no task gets more than its share. The driver sees a few samples and one count a segment.
    """
    session = rows.sparkSession
    runs = saved(rows.sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("__row")), "resampling-runs")
    total, keys = runs.count(), [*order, "__row"]
    segments = max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / rows_per_segment))
    # every run is sampled at the same distance, from a place that differs by run, so short runs count by their length too
    distance = max(1, total // (16 * segments))
    place = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1)) + F.pmod(F.xxhash64(F.shiftright("__row", 33)), F.lit(distance))
    samples = runs.where(place % distance == 0).select(*keys).orderBy(*keys).collect()
    splitters = samples[16::16]
    merged = runs.withColumn("__segment", _lower_bound(splitters, keys) if splitters else F.lit(0))
    counts = {r[0]: r[1] for r in merged.groupBy("__segment").count().collect()}
    before = np.cumsum([0, *(counts.get(s, 0) for s in range(len(splitters)))]).tolist()
    at = F.row_number().over(Window.partitionBy("__segment").orderBy(*keys))
    return merged.select(*rows.columns, (at + F.get(F.lit(before), F.col("__segment"))).alias("rank"))


def _lower_bound(splitters: list, keys: list[str]) -> Column:
    """How many of the sorted splitters lie before the row, by binary search."""
    columns = [F.array(*(F.lit(s[k]) for s in splitters)) for k in keys]
    steps = F.lit([1 << b for b in reversed(range(len(splitters).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        probe = F.struct(*(F.get(c, at + step - 1).alias(k) for c, k in zip(columns, keys, strict=True)))
        return F.when((at + step <= len(splitters)) & (probe < F.struct(*keys)), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, doc_id: str = "doc_id", text: str = "text",
              buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row: `rank` counts the drawn documents from the highest score, null for the others.

    Drawn are `percent` of the documents with at least `min_words` words, rounded down, in proportion to how much
    more likely their features are in the target's texts. Equal scores go by the smaller id, a null one first. Repeated
    rows are documents of their own. An empty target leaves the corpus' own shares to decide; an empty corpus gives no rows.
    """
    gain = gains(feature_counts(docs, text, buckets), feature_counts(target, text, buckets))
    rows = saved(scored(docs, gain, doc_id, text, seed), "resampling-scores")
    able = rows.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    order = ranked(able.withColumn("below", -F.col("score")), ["below", "doc_id"])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    out = ["doc_id", "n_features", "weight", "score"]
    return order.select(*out, rank.alias("rank")).unionByName(rows.where(F.col("n_words") < min_words).select(*out, F.lit(None).cast("long").alias("rank")))

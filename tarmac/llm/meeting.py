"""Finding out, for keys found in separate blocks of documents, what the other blocks have under them.

Documents are dealt into blocks of a few megabytes. A block's task sends each of its keys once, with one
number, to the bucket that the key belongs to; a bucket's task compares what came in and answers each
block. So a key that a third of all documents share costs one entry a block, and neither side grows
with a group of copies. The same exchange of texts serves every round of questions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "bucket int, rule string, block int, keys binary, numbers binary"
ANSWERS = "block int, rule string, keys binary, numbers binary"
NO_ID = -(1 << 63)


def _packed(x: np.ndarray) -> bytes:
    """64-bit integers as compressed byte planes, so that equal high bytes cost nothing."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(x: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(x), np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def in_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """(block, id, doc_id as text, text as bytes) and the number of blocks.

    `id` orders documents. Those without an id come first, by a hash of their text, which also deals them over all blocks.
    The given id travels as text, as pandas would turn numbers beside a null into floats.
    """
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID) + F.xxhash64(text).bitwiseAND(F.lit((1 << 40) - 1)))
    return docs.select(F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int").alias("block"), order.alias("id"),
                       F.col(doc_id).cast("string").alias("doc_id"), raw.alias("text")), blocks


def question(rule: str, block: int, keys: np.ndarray, numbers: np.ndarray, buckets: int) -> pd.DataFrame:
    """Rows that carry the keys to their buckets, by ranges of the key. Sorted keys leave small differences to store."""
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order].astype(np.int64)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(keys)] if len(keys) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pd.DataFrame({"bucket": [int(bucket[a]) for a, _ in spans], "rule": rule, "block": block, "keys": [_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans],
                         "numbers": [_packed(numbers[a:b]) for a, b in spans]}).astype({"bucket": "int32", "block": "int32"})


def _answered(rows: pd.DataFrame) -> pd.DataFrame:
    """Answers to the keys of one bucket under one rule: those that the rule holds for, with the smallest number.

    `repeated`: the numbers, which are counts, add up to two or more. `earlier`, with or without a further word: another number
    is smaller than one's own. `differing`: not all numbers are equal.
    """
    keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
    owner = np.repeat(np.arange(len(rows)), [len(k) for k in keys])
    keys, numbers = np.concatenate(keys), np.concatenate([_unpacked(n, np.int64) for n in rows["numbers"]])
    order = np.argsort(keys, kind="stable")
    keys, numbers, owner = keys[order], numbers[order], owner[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    least, rule = np.minimum.reduceat(numbers, starts), rows["rule"].iloc[0]
    if rule == "repeated":
        hit = (np.add.reduceat(numbers, starts) > 1)[group]
    elif rule.startswith("earlier"):
        hit = least[group] < numbers
    else:
        hit = (least != np.maximum.reduceat(numbers, starts))[group]
    keys, least, owner = keys[hit], least[group[hit]], owner[hit]
    order = np.argsort(owner, kind="stable")
    cuts = np.r_[0, np.flatnonzero(np.diff(owner[order])) + 1, len(order)] if len(order) else np.zeros(1, int)
    parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({"block": [rows["block"].iloc[owner[p[0]]] for p in parts], "rule": rule, "keys": [_packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts],
                         "numbers": [_packed(least[p]) for p in parts]}).astype({"block": "int32"})


def with_given_ids(found: DataFrame, docs: DataFrame, doc_id: str) -> DataFrame:
    """`found` with its doc_id, which is text, in the type that it has in `docs`."""
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def answers(questions: DataFrame) -> DataFrame:
    return questions.groupBy("bucket", "rule").applyInPandas(_answered, ANSWERS)


class Answers:
    """The answers that one block got, by rule."""

    def __init__(self, rows: pd.DataFrame):
        self.by_rule = {}
        for rule, part in rows.groupby("rule"):
            keys = np.concatenate([np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in part["keys"]])
            numbers = np.concatenate([_unpacked(n, np.int64) for n in part["numbers"]])
            order = np.argsort(keys, kind="stable")
            self.by_rule[rule] = keys[order], numbers[order]

    def look_up(self, rule: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key was answered, and the number that came with it."""
        known, numbers = self.by_rule.get(rule, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, numbers[at]


def ask(blocks: DataFrame, told: DataFrame | None, work: Callable[[pd.DataFrame, Answers], pd.DataFrame], schema: str) -> DataFrame:
    """Run `work` on the documents of each block, sorted by id and text, with the answers that the block got."""
    def ordered(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["id", "text"], kind="stable", ignore_index=True)

    if told is None:
        return blocks.groupBy("block").applyInPandas(lambda rows: work(ordered(rows), Answers(pd.DataFrame({"rule": []}))), schema)

    def with_answers(rows: pd.DataFrame, got: pd.DataFrame) -> pd.DataFrame:
        return work(ordered(rows), Answers(got))

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(with_answers, schema)

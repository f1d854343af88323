"""Near-duplicate detection by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at most `radius` bits apart have a common variant at most `radius / 2` flipped bits
away from each. So every distinct fingerprint emits all variants within half the radius, equal
variants meet in one shuffle, and the fingerprints that meet are verified and linked. A variant has
no more distinct fingerprints around it than there are variants of one fingerprint, which bounds
every group however many documents are copies; copies share one fingerprint and are never paired.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved
from tarmac.operators.graph import connected_components

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SEGMENT = 1 << 20


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of `data` in runs of about a megabyte, each beginning with the last `overlap` words of the one before."""
    at, carry = 0, []
    while at < len(data):
        cut = _SPACE.search(data, at + _SEGMENT)
        end = cut.start() if cut else len(data)
        words = carry + data[at:end].split()
        yield words
        carry, at = words[max(0, len(words) - overlap):] if overlap else [], end


def simhash(data: bytes, shingle: int) -> int:
    """64-bit fingerprint: a bit is set when it is set in more than half of the shingles' hashes."""
    ones, total, short = np.zeros(64, np.int64), 0, []
    for words in _word_runs(data, shingle - 1):
        if len(words) < shingle:
            short = words
            continue
        ends = np.cumsum([len(w) + 1 for w in words])
        line, starts = b" ".join(words), [0, *ends[:-shingle].tolist()]
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)]
        bits = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        for at in range(0, len(bits), 1 << 16):
            ones += np.unpackbits(bits[at:at + (1 << 16)], axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(short), 42) if short else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row; a null or wordless text has fingerprint 0.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text of fewer words than a
    shingle is one shingle. Hashes are XXH64 with seed 42 over UTF-8.
    """
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = partial(simhash, shingle=shingle)
        for b in batches:
            yield pd.Series(np.array([one(bytes(t).lower()) for t in b], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), hashed(F.coalesce(F.col(text).cast("binary"), F.lit(b""))).alias("fingerprint"))


def near_links(prints: DataFrame, radius: int = 2, column: str = "fingerprint") -> DataFrame:
    """(src, dst) links that connect all fingerprints at most `radius` bits apart (an even number).

    Any two fingerprints around one variant are within the radius, so linking each to the smallest
    one connects them all without emitting every pair.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be even, half of it on either side")
    masks = [sum(1 << b for b in bits) for r in range(radius // 2 + 1) for bits in combinations(range(64), r)]
    signed = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    fp = prints.select(F.col(column).alias("fp")).distinct()
    ball = fp.select("fp", F.explode(signed).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    met = ball.groupBy("variant").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    pairs = met.select(F.array_min("fps").alias("src"), F.explode("fps").alias("dst")).where("src <> dst").distinct()
    return pairs.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked, directly or through others, by
    fingerprints at most `radius` bits apart share the smallest doc_id among them.

    Rows with a null doc_id keep it and take part in their group; a group of such rows alone has a null component.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle), "simhash-fingerprints")
    groups = connected_components(near_links(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(lookup, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents with one of each near-duplicate group: the smallest doc_id, or any row where none has an id."""
    row = F.xxhash64(doc_id, text)
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), row.alias("row"))
    groups = near_duplicates(docs.select(order.alias("order"), F.col(text).alias("text")), "order", "text", shingle, radius)
    kept = groups.select(F.col("component_id.row").alias("__kept")).distinct()
    # rows equal in id and text have one key, so one of them is chosen last
    return docs.withColumn("__row", row).join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).drop("__row")

"""Benchmark decontamination with a positional inverted index of the training texts.

The index is built once and stored: each of its rows covers about a megabyte of documents and lists,
for every term in them, the positions at which it stands. A search takes the test texts' windows of
consecutive words, starts from each window's rarest term, and intersects the other terms' lists,
shifted by their offsets, with its positions. What remains are exact phrase matches; windows whose
terms all stand near the rarest one, in any order, are proximity matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.rolling import BYTE_CODES, words_of
from tarmac.llm.tables import saved

#: Word characters are letters and digits of ASCII and everything beyond it; A-Z count as a-z.
_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_FOLDED = BYTE_CODES.copy()
_FOLDED[65:91] = BYTE_CODES[97:123]


def _terms(text: bytes) -> np.ndarray:
    return words_of(np.frombuffer(text, np.uint8), _WORD, _FOLDED)[2]


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 1_000_000) -> DataFrame:
    """The stored index: one row per block of documents of about `block_bytes` of text.

    Columns: block, doc_ids, doc_ends (word count up to each document's end), terms (sorted 64-bit hashes),
    term_ends, positions (per term, ascending). Arrays of numbers are stored as binary. Null texts have no words.
    """
    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, names, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def flush() -> pd.DataFrame:
            found = words_of(np.frombuffer(b"\n".join(texts), np.uint8), _WORD, _FOLDED)
            ends = np.searchsorted(found[0], np.cumsum([len(t) + 1 for t in texts]))
            order = np.argsort(found[2], kind="stable")
            ranked = found[2][order]
            last = np.flatnonzero(np.r_[ranked[1:] != ranked[:-1], True]) if len(ranked) else np.zeros(0, np.int64)
            return pd.DataFrame({"block": [block], "doc_ids": [names], "doc_ends": [ends.astype("<i4").tobytes()], "terms": [ranked[last].tobytes()],
                                 "term_ends": [(last + 1).astype("<i4").tobytes()], "positions": [order.astype("<i4").tobytes()]})

        for batch in batches:
            for name, value in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(name)
                texts.append(bytes(value))
                size += len(texts[-1])
                if size >= block_bytes:
                    yield flush()
                    block, names, texts, size = block + 1, [], [], 0
        if names:
            yield flush()

    # ids travel as text, as pandas would turn numbers beside a null into floats
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    index = rows.mapInPandas(posted, "block long, doc_ids array<string>, doc_ends binary, terms binary, term_ends binary, positions binary")
    return saved(index.withColumn("doc_ids", F.col("doc_ids").cast(T.ArrayType(docs.schema[doc_id].dataType))), "positional-index")


def _windows(items: list[tuple[str, bytes]], width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(item numbers, matrix of term hashes) for each window length that occurs."""
    by_length: dict[int, tuple[list, list]] = {}
    for i, (_, text) in enumerate(items):
        terms = _terms(text)
        n = min(width, len(terms))
        if n:
            rows = np.lib.stride_tricks.sliding_window_view(terms, n)
            owner, parts = by_length.setdefault(n, ([], []))
            owner.append(np.full(len(rows), i))
            parts.append(rows)
    return [(np.concatenate(o), np.concatenate(p)) for o, p in by_length.values()]


class _Postings:
    """The postings of one block, as ascending keys of term rank and position."""

    def __init__(self, terms: bytes, term_ends: bytes, positions: bytes):
        self.terms, self.ends = np.frombuffer(terms, np.uint64), np.frombuffer(term_ends, "<i4").astype(np.int64)
        self.begins = np.r_[0, self.ends[:-1]]
        self.positions = np.frombuffer(positions, "<i4").astype(np.int64)
        self.keys = np.repeat(np.arange(len(self.terms)), self.ends - self.begins) << 32 | self.positions

    def next_key(self, rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first key at or after (rank, position)."""
        at = np.searchsorted(self.keys, rank << 32 | np.maximum(position, 0))
        return np.where(at < len(self.keys), self.keys[np.minimum(at, len(self.keys) - 1)], -1)

    def search(self, windows: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Exact matches as (window, first position), and proximity matches as (window, position of the rarest term)."""
        none = np.zeros(0, np.int64)
        if not len(self.terms):
            return none, none, none, none
        ranks = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        alive = np.flatnonzero((self.terms[ranks] == windows).all(1))
        ranks = ranks[alive]
        count = (self.ends - self.begins)[ranks]
        by_rarity = np.argsort(count, axis=1, kind="stable")
        rarest = by_rarity[:, 0] if len(alive) else none
        rows = np.arange(len(alive))
        n = count[rows, rarest]
        of = np.repeat(rows, n)
        at = self.positions[np.repeat(self.begins[ranks[rows, rarest]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        exact_of, start = of, at - rarest[of]
        near_of, pivot = of, at
        for j in range(1, windows.shape[1]):
            offset = by_rarity[exact_of, j]
            rank = ranks[exact_of, offset]
            keep = (start >= 0) & (self.next_key(rank, start + offset) == (rank << 32 | np.maximum(start + offset, 0)))
            exact_of, start = exact_of[keep], start[keep]
            rank = ranks[near_of, by_rarity[near_of, j]]
            found = self.next_key(rank, pivot - reach)
            keep = (found >= 0) & (found <= (rank << 32 | pivot + reach))
            near_of, pivot = near_of[keep], pivot[keep]
        keep = start >= 0
        return alive[exact_of[keep]], start[keep], alive[near_of], pivot


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Overlapping and touching spans merged."""
    out: list[list[int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def search_index(index: DataFrame, tests: DataFrame, item_id: str = "item_id", text: str = "text", width: int = 10, reach: int = 15,
                 query_bytes: int = 16_000_000) -> DataFrame:
    """One row per indexed document: doc_id, n_words, spans (word ranges of exact matches), items and near_items (ids, sorted).

    A window is `width` consecutive words of a test text, or all words of a shorter one; it is near where each of
    its words stands within `reach` words of its rarest. Tests are sent to the tasks in blocks of about
    `query_bytes`, one search each, so their number isn't limited. Tests without an id or words match nothing.
    """
    queries = tests.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(F.col(item_id).cast("string").alias("i"), F.col(text).cast("binary").alias("t"))
    blocks = max(1, math.ceil((queries.agg(F.sum(F.length("t"))).first()[0] or 0) / query_bytes))
    parts = [_searched(index, queries.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b), width, reach) for b in range(blocks)]
    if blocks == 1:
        return parts[0].drop("block", "place")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)

    @F.pandas_udf("array<array<long>>")
    def merged(spans: pd.Series) -> pd.Series:
        return spans.map(lambda s: _spans(np.array([x[0] for x in s], np.int64), np.array([x[1] for x in s], np.int64)))

    together = found.groupBy("block", "place").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")))
    return together.select("doc_id", "n_words", merged("spans").alias("spans"), *(F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")))


def _searched(index: DataFrame, queries: DataFrame, width: int, reach: int) -> DataFrame:
    items = sorted((r.i, bytes(r.t)) for r in queries.collect())
    names = np.array([i for i, _ in items], object)
    windows = _windows(items, width)

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                postings = _Postings(row.terms, row.term_ends, row.positions)
                ends = np.frombuffer(row.doc_ends, "<i4").astype(np.int64)
                hits = []  # (document, item, start, end, exact)
                for owner, matrix in windows:
                    w, start, near, pivot = postings.search(matrix, reach)
                    doc = np.searchsorted(ends, start, "right")
                    whole = start + matrix.shape[1] <= ends[doc]
                    hits.append((doc[whole], owner[w[whole]], start[whole], start[whole] + matrix.shape[1], np.ones(whole.sum(), bool)))
                    hits.append((np.searchsorted(ends, pivot, "right"), owner[near], pivot, pivot, np.zeros(len(near), bool)))
                doc, item, start, end, exact = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else [np.zeros(0, np.int64)] * 5
                n = len(ends)
                spans, found, close = [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
                order = np.argsort(doc, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
                    d, e = doc[part[0]], exact[part].astype(bool)
                    begins = ends[d - 1] if d else 0
                    spans[d] = _spans(start[part][e] - begins, end[part][e] - begins)
                    found[d] = sorted(set(names[item[part][e]]))
                    close[d] = sorted(set(names[item[part][~e]]))
                yield pd.DataFrame({"block": row.block, "place": np.arange(n), "doc_id": pd.Series(list(row.doc_ids), dtype=object), "n_words": np.diff(ends, prepend=0),
                                    "spans": spans, "items": found, "near_items": close})

    named = index.withColumn("doc_ids", F.col("doc_ids").cast("array<string>")).mapInPandas(
        matched, "block long, place long, doc_id string, n_words long, spans array<array<long>>, items array<string>, near_items array<string>")
    return named.withColumn("doc_id", F.col("doc_id").cast(index.schema["doc_ids"].dataType.elementType))


def without_contaminated(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 10) -> DataFrame:
    """The documents that hold no window of a test text; rows are told apart by id and text, so ids may be null or repeated."""
    keyed = docs.select(F.xxhash64(doc_id, text).alias("__row"), F.col(text).alias("text"))
    hits = search_index(build_index(keyed, "__row"), tests, width=width).where(F.size("items") > 0).select(F.col("doc_id").alias("__hit")).distinct()
    return docs.join(hits, F.xxhash64(docs[doc_id], docs[text]) == hits["__hit"], "left_anti")

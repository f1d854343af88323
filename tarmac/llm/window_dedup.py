"""Removal of repeated word windows, with a count-min sketch in front of the exact grouping.

Every block of documents counts, in a sketch of hashed cells, the least word run of each of its
windows; equal windows have equal least runs, so the merged count of a run is never below a window's
own. Only windows whose cells all count two or more go on to the second pass, which groups exactly
those by their hash. A sketch's cells are merged where they belong, so no task and not the driver
holds a whole one, and its width follows the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tarmac.llm import meeting
from tarmac.llm.rolling import mixed, prefix_sums, sliding, window_hashes, words_of

_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
SKETCH_ROWS = 2


class _Words:
    """The words of a block's documents in order, and the hashes of their windows."""

    def __init__(self, rows: pd.DataFrame, size: int):
        self.texts = [bytes(t) for t in rows["text"]]
        starts, _, words = words_of(np.frombuffer(b"\n".join(self.texts), np.uint8), _WORD)
        self.ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in self.texts]))
        self.doc = np.repeat(np.arange(len(rows)), np.diff(self.ends, prepend=0))
        self.ids = rows["id"].to_numpy(np.int64)
        sums, run = prefix_sums(words), max(1, size // 2)
        self.windows = window_hashes(sums, size)
        n = len(self.windows)
        self.inside = self.doc[:n] == self.doc[size - 1:size - 1 + n]
        self.runs, self.span = window_hashes(sums, run), size - run + 1
        self.least = sliding(np.minimum, self.runs, self.span)[:n]

    def counted_runs(self) -> np.ndarray:
        """The runs that are the least of some window, once for each place at which they stand."""
        reached = np.concatenate([np.zeros(self.span - 1, np.uint64), np.where(self.inside, self.least, np.uint64(0)), np.zeros(self.span - 1, np.uint64)])
        return self.runs[(sliding(np.maximum, reached, self.span) == self.runs) & (self.runs > 0)] if len(self.least) else self.runs[:0]


def _cells(runs: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each row of the sketch, the cell of each run, with the row's number in the lowest bits."""
    shift = np.uint64(64 - bits)
    return [(mixed(runs + np.uint64(row)) >> shift << shift) | np.uint64(row) for row in range(SKETCH_ROWS)]


def without_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20, block_bytes: int = 4_000_000) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row: the words left, joined by single spaces.

    A word goes if a window of `size` consecutive words covers it that also starts earlier: in a document with
    a smaller integer id, or before in the same one. Rows without an id come first, by a hash of their text, and rows with equal ids follow
    each other in the order of their texts. Null texts have no words.
    """
    blocks, n = meeting.in_blocks(docs, doc_id, text, block_bytes)
    bits = min(60, max(24, int(n * block_bytes).bit_length() + 2))

    def sketch(rows: pd.DataFrame, _: meeting.Answers) -> pd.DataFrame:
        runs = _Words(rows, size).counted_runs()
        cells, counts = np.unique(np.concatenate(_cells(runs, bits)), return_counts=True)
        return meeting.question("repeated", int(rows["block"][0]), cells, counts, n)

    def exact(rows: pd.DataFrame, got: meeting.Answers) -> pd.DataFrame:
        words = _Words(rows, size)
        least, back = np.unique(words.least, return_inverse=True)
        maybe = np.logical_and.reduce([got.look_up("repeated", c)[0] for c in _cells(least, bits)])[back] & words.inside
        at = np.flatnonzero(maybe)
        keys, first = np.unique(words.windows[at], return_index=True)
        return meeting.question("earlier", int(rows["block"][0]), keys, words.ids[words.doc[at[first]]], n)

    def removed(rows: pd.DataFrame, got: meeting.Answers) -> pd.DataFrame:
        words = _Words(rows, size)
        at = np.flatnonzero(words.inside)
        keys, first, back = np.unique(words.windows[at], return_index=True, return_inverse=True)
        later = (np.arange(len(at)) != first[back]) | got.look_up("earlier", keys)[0][back]
        edges = np.zeros(len(words.doc) + 1, np.int64)
        edges[at[later]] += 1
        np.subtract.at(edges, at[later] + size, 1)
        gone, begins, texts, counts = np.cumsum(edges)[:-1] > 0, np.r_[0, words.ends[:-1]], [], []
        for t, a, b in zip(words.texts, begins, words.ends, strict=True):
            out, kept = gone[a:b], t.split()
            if out.any():
                kept = [w for w, g in zip(kept, out.tolist(), strict=True) if not g]
            texts.append(b" ".join(kept).decode())
            counts.append(int(out.sum()))
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": np.diff(words.ends, prepend=0), "n_removed": counts, "text": texts})

    sketched = meeting.answers(meeting.ask(blocks, None, sketch, meeting.QUESTIONS))
    first_places = meeting.answers(meeting.ask(blocks, sketched, exact, meeting.QUESTIONS))
    return meeting.with_given_ids(meeting.ask(blocks, first_places, removed, "doc_id string, n_words long, n_removed long, text string"), docs, doc_id)

"""Removal of repeated byte strings by prefix-free parsing, for highly repetitive text.

A rolling hash picks triggers: the least hash among the short strings within every `size` bytes. All
positions with the same trigger, with the bytes their strings reach, are a phrase, so equal stretches
of text are cut into equal phrases wherever they stand. The parse, a document's sequence of phrases, is
compared phrase by phrase: one that an earlier document has is repeated as a whole, and only its first
copy, the dictionary's entry, is looked into. There, strings of different phrases can be equal only
under the same trigger; the suffixes of just those entries are sorted together, to their first `size`
bytes, which gives each string's place in corpus order and with it the first document that has it.
Suffixes are ordered by hash: what counts is which of them are equal, not which letter comes first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tarmac.llm import meeting
from tarmac.llm.rolling import BYTE_CODES, prefix_sums, sliding, span_hashes, window_hashes

#: Triggers are only a first sieve, for which so many of their hash's bits do.
_SIEVE = np.uint64((1 << 64) - (1 << 20))


class _Phrases:
    """The phrases of a block's documents: for each, its document, first and last string, trigger and hash."""

    def __init__(self, rows: pd.DataFrame, size: int):
        self.texts, self.size = [bytes(t) for t in rows["text"]], size
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in self.texts])
        self.ids = rows["id"].to_numpy(np.int64)
        self.sums = prefix_sums(BYTE_CODES[data])
        run = max(1, size // 2 - 1)
        least = sliding(np.minimum, window_hashes(self.sums, run), size - run + 1)
        new = np.r_[True, least[1:] != least[:-1]] if len(least) else np.zeros(0, bool)
        begins = np.r_[0, self.ends[:-1]]
        inner = np.minimum(begins, len(least))
        new[inner[inner < len(least)]] = True
        stops = np.maximum(self.ends - size + 1, begins)  # where a document's last strings have started
        new[stops[stops < len(least)]] = True
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(least)] - 1
        doc = np.searchsorted(self.ends, first, "right")
        whole = last + size <= self.ends[doc] if len(first) else np.zeros(0, bool)
        self.first, self.last, self.doc = first[whole], last[whole], doc[whole]
        self.trigger, self.id = least[self.first], self.ids[self.doc]
        self.hash = span_hashes(self.sums, self.first, self.last + size)

    def strings_of(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string of the given phrases."""
        n = self.last[phrases] - self.first[phrases] + 1
        at = np.repeat(self.first[phrases], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return at, span_hashes(self.sums, at, at + self.size)

    def entries(self, got: meeting.Answers) -> tuple[np.ndarray, np.ndarray]:
        """Whether an earlier document has the whole phrase, and otherwise whether its strings need a look."""
        keys, first, back = np.unique(self.hash, return_index=True, return_inverse=True)
        copied = (self.id > self.id[first][back]) | got.look_up("earlier", keys)[0][back]
        return copied, ~copied & got.look_up("differing", self.trigger)[0]


def _least_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest id of each, and each row's place among them; ids are ascending already."""
    distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, ids[first], back


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50, block_bytes: int = 4_000_000) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: the byte ranges removed, and the bytes left.

    A byte goes if a string of `size` bytes covers it that also starts in a document with a smaller integer id.
    Strings never reach across documents, and those of the text as given count, not of what is left. Rows without
    an id come first, by a hash of their text; rows with equal ids don't count as earlier than each other. A null text is empty.
    """
    blocks, n = meeting.in_blocks(docs, doc_id, text, block_bytes)

    def triggers(rows: pd.DataFrame, _: meeting.Answers) -> pd.DataFrame:
        p = _Phrases(rows, size)
        pairs = pd.DataFrame({"t": p.trigger & _SIEVE, "d": p.doc}).drop_duplicates()
        keys, counts = np.unique(pairs["t"].to_numpy(), return_counts=True)
        return meeting.question("repeated", int(rows["block"][0]), keys, counts, n)

    def phrases(rows: pd.DataFrame, got: meeting.Answers) -> pd.DataFrame:
        p, block = _Phrases(rows, size), int(rows["block"][0])
        met = np.flatnonzero(got.look_up("repeated", p.trigger & _SIEVE)[0])
        keys, ids, _ = _least_ids(p.hash[met], p.id[met])
        under = pd.Series(p.hash[met].view(np.int64)).groupby(p.trigger[met]).agg(["min", "max"])
        several = under[under["min"] != under["max"]]
        triggers = np.concatenate([under.index.to_numpy(np.uint64), several.index.to_numpy(np.uint64)])
        return pd.concat([meeting.question("earlier", block, keys, ids, n),
                          meeting.question("differing", block, triggers, np.concatenate([under["min"].to_numpy(np.int64), several["max"].to_numpy(np.int64)]), n)])

    def strings(rows: pd.DataFrame, got: meeting.Answers) -> pd.DataFrame:
        p = _Phrases(rows, size)
        at, hashes = p.strings_of(np.flatnonzero(p.entries(got)[1]))
        keys, ids, _ = _least_ids(hashes, p.ids[np.searchsorted(p.ends, at, "right")])
        return meeting.question("earlier string", int(rows["block"][0]), keys, ids, n)

    def removed(rows: pd.DataFrame, got: meeting.Answers) -> pd.DataFrame:
        p = _Phrases(rows, size)
        copied, unsure = p.entries(got)
        at, hashes = p.strings_of(np.flatnonzero(unsure))
        own = p.ids[np.searchsorted(p.ends, at, "right")]
        keys, ids, back = _least_ids(hashes, own)
        at = at[(own > ids[back]) | got.look_up("earlier string", keys)[0][back]]
        edges = np.zeros(len(p.sums) + 1, np.int64)
        np.add.at(edges, np.r_[p.first[copied], at], 1)
        np.subtract.at(edges, np.r_[p.last[copied] + size, at + size], 1)
        gone, spans, kept, begin = np.cumsum(edges)[:len(p.sums) - 1] > 0, [], [], 0
        for t, end in zip(p.texts, p.ends, strict=True):
            out = np.zeros(len(t) + 2, np.int8)
            out[1:-1] = gone[begin:end]
            cuts = np.flatnonzero(np.diff(out)).reshape(-1, 2)
            spans.append(cuts.tolist())
            kept.append(np.frombuffer(t, np.uint8)[out[1:-1] == 0].tobytes() if len(cuts) else t)
            begin = end
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": [len(t) for t in p.texts], "spans": spans, "kept": kept})

    shared = meeting.answers(meeting.ask(blocks, None, triggers, meeting.QUESTIONS))
    parsed = meeting.answers(meeting.ask(blocks, shared, phrases, meeting.QUESTIONS))
    sorted_strings = meeting.answers(meeting.ask(blocks, parsed, strings, meeting.QUESTIONS))
    found = meeting.ask(blocks, parsed.unionByName(sorted_strings), removed, "doc_id string, n_bytes long, spans array<array<long>>, kept binary")
    return meeting.with_given_ids(found, docs, doc_id)

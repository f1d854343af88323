"""Packing of tokenised documents into fixed-length training sequences of even attention cost.

The cost of a piece of n tokens is `linear * n + quadratic * n ** 2`, as its tokens attend to each
other only. Pieces are placed in descending length, each into the cheapest sequence that still has
room for it; a piece that fits nowhere whole is cut. The sequences' lengths are set beforehand so
that they add up to exactly the tokens there are: full ones, and powers of two for the rest.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from struct import pack as pack_ids
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe can begin an ending of its own
#: The characters that byte-level models have for bytes: printable ones stand for themselves, the others follow from 256 on.
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}

_encoders: dict[int, TextEncoder] = {}


class TextEncoder:
    """Token ids of texts, each followed by an end id, as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space gives a text's words the same ids wherever they stand, so each word is encoded
    once and remembered; other tokenizers get whole texts. About `max_words` words are kept: when half of
    that is new, those not met since the last time are forgotten. Where the tokenizer folds case and cuts off
    punctuation, plain words go to its model directly, which spares them most of the work.
    """

    def __init__(self, definition: str, end_id: int, max_words: int = 1_600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.end, self.max_words, self.words, self.older, self.tails = np.array([end_id], "<u4").tobytes(), max_words, {"": b""}, {}, {"": b""}
        sample = "Two  words,\nthen 3 more."
        self.by_word = self._ids(sample) == b"".join(map(self._ids, sample.split()))
        plain = ["Words", "Über,##", "naïve...", "Дом", "雨)"]
        self.by_model = self.by_word and all(self._plain(w) == self._ids(w) for w in plain)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _modelled(self, text: str) -> bytes:
        found = [t.id for t in self.model.tokenize(text)]
        return pack_ids(f"<{len(found)}I", *found)

    def _plain(self, word: str) -> bytes | None:
        """The ids of a word of letters with or without punctuation after it; None for any other."""
        core = word.rstrip(PUNCTUATION)
        if not core.isalpha():
            return None
        low = core.lower()
        if not core.isascii():
            # these letters' lower case depends on what follows or isn't a letter alone
            if "İ" in core or "Σ" in core or not is_normalized("NFC", core):
                return None
            low = low.encode().decode("latin-1").translate(_BYTES)
        tail = word[len(core):]
        if tail not in self.tails:
            if len(self.tails) > 100_000:
                self.tails = {"": b""}
            self.tails[tail] = self._modelled(tail)
        return self._modelled(low) + self.tails[tail]

    def _learn(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(encoded.ids, "<u4").tobytes(), np.array([-1 if w is None else w for w in encoded.word_ids], np.int64)
        ends = (4 * np.searchsorted(of, np.arange(len(words)), "right")).tolist()
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends[:-1]], ends, strict=True))

    def encode(self, text: str) -> bytes:
        if not self.by_word or "<|" in text:  # special tokens may hold or adjoin anything
            return self._ids(text) + self.end
        if len(self.words) > self.max_words // 2:
            self.older, self.words = self.words, {"": b""}
        words, known, other = text.replace("\n", " ").split(" "), self.words, []
        for w in {w for w in words if w not in known}:
            ids = self.older.get(w) or (self._plain(w) if self.by_model else None)
            if ids is None:
                other.append(w)
            else:
                known[w] = ids
        if other:
            self._learn(other)
        return b"".join(map(known.__getitem__, words)) + self.end


def _encoder(definition: str, end_id: int) -> TextEncoder:
    """One encoder per Python worker, so its words outlive a task."""
    key = hash((definition, end_id))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, end_id)
    return _encoders[key]


def balanced(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; the sequences have no empty room."""
    total = sum(lengths)
    rest = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)
    size, cost, pieces = room.copy(), np.zeros(len(room)), []
    nearly_full = 0  # sequences before this one hold a full-length piece

    def place(doc: int, start: int, n: int, seq: int) -> None:
        pieces.append((doc, start, n, seq, int(size[seq] - room[seq])))
        room[seq] -= n
        cost[seq] += linear * n + quadratic * n * n

    remainders = []
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            place(doc, start, capacity, nearly_full)
            nearly_full += 1
        if n % capacity:
            remainders.append((n % capacity, doc, n - n % capacity))
    for n, doc, start in sorted(remainders, key=lambda x: (-x[0], x[1])):
        while n:
            fits = room >= n
            seq = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(room.argmax())
            part = min(n, int(room[seq]))
            place(doc, start, part, seq)
            start, n = start + part, n - part
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1,
         linear: float = 4096.0, quadratic: float = 1.0, group_tokens: int = 4_000_000) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    Each partition packs its own documents in groups of about `group_tokens` tokens, which bounds memory
    and needs no shuffle. A document is its text's ids and `end_id`; a null text has only the latter.
    `linear` and `quadratic` weigh a token's fixed cost against its attention. The tokenizer file is read
    where this is called and sent to the tasks. An empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, first = _encoder(definition, end_id), TaskContext.get().partitionId() << 36
        names, ids, tokens = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal first
            lengths = [len(x) // 4 for x in ids]
            rows = [(names[d], s, n, ids[d][4 * s:4 * (s + n)], lengths[d], first + q, at) for d, s, n, q, at in balanced(lengths, capacity, linear, quadratic)]
            first += max(r[5] for r in rows) - first + 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            out["doc_id"] = pd.Series([r[0] for r in rows], dtype=object)
            return out

        for batch in batches:
            for name, value in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(name)
                ids.append(encoder.encode(value))
                tokens += len(ids[-1]) // 4
                if tokens >= group_tokens:
                    yield flush()
                    names, ids, tokens = [], [], 0
        if ids:
            yield flush()

    # ids travel as text, as pandas would turn numbers beside a null into floats
    pieces = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        packed, "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))

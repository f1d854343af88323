import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing
from tests.llm.rows import empty, frame, made_texts

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("group", [700, 4_000_000])
def test_every_token_lies_in_one_piece(spark, name, group):
    texts, path = made_texts() + ["odd <|endoftext|> don't we'll 1999 é İΣ ΑΣ"], os.path.join(FOLDER, name)
    rows = packing.pack(frame(spark, texts), path, capacity=256, group_tokens=group).collect()
    tokenizer = Tokenizer.from_file(path)
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(docs) == {3 * i for i in range(len(texts))}
    for d, pieces in docs.items():
        pieces.sort(key=lambda r: r.start)
        want = [*tokenizer.encode(texts[d // 3] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(want)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        lengths = [p.length for p in pieces]
        assert [p.offset for p in pieces] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) <= 256 and sum(lengths).bit_count() == 1


def test_costs_are_even():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 900, 3000).tolist()
    cost = {}
    for _, _, n, seq, _ in packing.balanced(lengths, 2048, 0.0, 1.0):
        cost[seq] = cost.get(seq, 0) + n * n
    full = list(cost.values())[:-11]
    assert np.std(full) < 0.25 * np.mean(full)


def test_empty_table(spark):
    assert packing.pack(empty(spark), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0

import random
import re

import pytest

from tarmac.llm import phrase_dedup, window_dedup
from tests.llm.rows import empty, frame, made_texts, sentence


def more_texts(seed: int) -> list:
    """Passages cut and joined anew, so that repeats begin and end anywhere, within and across documents."""
    rng = random.Random(seed)
    pool = [sentence(rng, 70) for _ in range(6)]
    cut = lambda t: t[(a := rng.randrange(len(t))):a + rng.randrange(20, 200)]
    return made_texts(seed, 20) + [rng.choice(["", " ", "\n"]).join(cut(rng.choice(pool)) for _ in range(rng.randint(1, 6))) for _ in range(80)]


def removed_words(texts: list, size: int) -> dict:
    seen, out = set(), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for a in range(len(words) - size + 1):
            window = tuple(words[a:a + size])
            if window in seen:
                gone |= set(range(a, a + size))
            seen.add(window)
        out[3 * i] = (len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone))
    return out


def removed_bytes(texts: list, size: int) -> dict:
    seen, out = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[a:a + size] for a in range(len(data) - size + 1)]
        gone = set().union(*(range(a, a + size) for a, s in enumerate(strings) if s in seen))
        seen.update(strings)
        spans = sum(a - 1 not in gone for a in gone)
        out[3 * i] = (len(data), len(gone), spans, bytes(b for a, b in enumerate(data) if a not in gone))
    return out


@pytest.mark.parametrize("size,block", [(5, 3000), (20, 20_000), (20, 4_000_000)])
def test_windows_match_brute_force(spark, size, block):
    texts = more_texts(size + block)
    rows = window_dedup.without_repeated_windows(frame(spark, texts), size=size, block_bytes=block).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == removed_words(texts, size)


@pytest.mark.parametrize("size,block", [(12, 3000), (50, 20_000), (50, 4_000_000)])
def test_strings_match_brute_force(spark, size, block):
    texts = more_texts(size + block)
    rows = phrase_dedup.without_repeated_strings(frame(spark, texts), size=size, block_bytes=block).collect()
    assert {r.doc_id: (r.n_bytes, sum(b - a for a, b in r.spans), len(r.spans), bytes(r.kept)) for r in rows} == removed_bytes(texts, size)


def test_missing_ids_and_empty_tables(spark):
    text = "these are the words of a text that is long enough to be seen as a repeated one by both ways of looking at it"
    df = spark.createDataFrame([(None, text), (4, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in window_dedup.without_repeated_windows(df).collect()) == [(0, 0), (0, 0), (4, len(text.split()))]
    assert sorted((r.doc_id or 0, len(r.kept)) for r in phrase_dedup.without_repeated_strings(df).collect()) == [(0, 0), (0, len(text)), (4, 0)]
    assert window_dedup.without_repeated_windows(empty(spark)).count() == phrase_dedup.without_repeated_strings(empty(spark)).count() == 0

import re
from itertools import combinations

import pytest
import xxhash

from tarmac.llm import simhash
from tests.llm.rows import empty, frame, made_texts


def reference_print(text) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def reference_groups(prints: dict, radius: int) -> dict:
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {d: root(d) for d in prints}


def test_groups_match_brute_force(spark):
    texts = made_texts()
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = {3 * i: reference_print(t) for i, t in enumerate(texts)}
    groups = reference_groups(prints, 2)
    assert found == {d: (prints[d], groups[d]) for d in prints}


def test_links_connect_all_fingerprints_within_the_radius(spark):
    # fingerprints around one centre, a chain of two-bit steps, and the sign bit
    values = [0, 1, 2, 3, 1 << 63, (1 << 63) | 1] + [sum(1 << b for b in range(2 * k)) << 8 for k in range(1, 12)]
    df = spark.createDataFrame([(v if v < 1 << 63 else v - (1 << 64),) for v in values], "fingerprint long")
    links = {(r.src % 2**64, r.dst % 2**64) for r in simhash.near_links(df).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    linked = {v: v for v in values}
    for _ in values:
        for a, b in links:
            linked[a] = linked[b] = min(linked[a], linked[b])
    want = reference_groups(dict(enumerate(values)), 2)
    assert {i: linked[v] for i, v in enumerate(values)} == {i: min(values[j] for j in want if want[j] == want[i]) for i in want}


def test_one_of_each_group_stays(spark):
    df = frame(spark, ["one two three four", "One two three four", "something else entirely here", None, ""])
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 6, 9]
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_odd_radius_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.range(1).selectExpr("id AS fingerprint"), 3)


def test_long_texts_are_read_in_runs(monkeypatch):
    text = ("some words of a long text " * 300).encode()
    whole = simhash.simhash(text, 3)
    monkeypatch.setattr(simhash, "_SEGMENT", 50)
    assert simhash.simhash(text, 3) == whole


def test_one_row_stays_where_ids_are_null_or_repeated(spark):
    rows = [(None, "one two three four")] * 3 + [(1, "something else entirely here")] * 2 + [(None, "a third text stands here"), (7, "a third text stands here")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "one two three four"), (1, "something else entirely here"), (7, "a third text stands here")]

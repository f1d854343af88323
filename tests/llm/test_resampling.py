import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from tarmac.llm import resampling
from tests.llm.rows import empty, frame, made_texts


def features(text) -> list:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def reference(texts: dict, target: list, percent: int, buckets: int = 10_000) -> dict:
    found = {d: features(t) for d, t in texts.items()}
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = Counter(bucket(f) for fs, _ in found.values() for f in fs), Counter(bucket(f) for x in target for f in features(x)[0])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)]
    rows = {}
    for d, (fs, n) in found.items():
        weight, u = sum(gain[bucket(f)] for f in fs), int(sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((u + 0.5) / 4294967296))), n
    able = sorted((d for d in rows if rows[d][3] >= 20), key=lambda d: (-rows[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(able[:len(able) * percent // 100])}
    return {d: (*r[:3], ranks.get(d)) for d, r in rows.items()}


def test_weights_scores_and_ranks_match_brute_force(spark):
    texts = made_texts() + ["tie " * 30] * 3
    target = [t for t in texts[:9] if t] + [None, ""]
    found = resampling.resampled(frame(spark, texts), frame(spark, target), percent=40).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == reference({3 * i: t for i, t in enumerate(texts)}, target, 40)


def test_long_texts_are_read_in_runs(monkeypatch):
    text = ("Some words, of a long_text; ünd 7 " * 90).encode()
    whole = sorted(b for part in resampling.feature_buckets(text, 1000) for b in part.tolist())
    monkeypatch.setattr(resampling, "_SEGMENT", 3)
    assert sorted(b for part in resampling.feature_buckets(text, 1000) for b in part.tolist()) == whole


def test_ranks_are_exact_with_ties_nulls_and_many_segments(spark):
    values = [(None if i % 11 == 0 else i * 7919 % 40, None if i % 5 == 0 else str(i % 3)) for i in range(3000)] + [(5, "1")] * 1500
    df = spark.createDataFrame(values, "a long, b string").repartition(7)
    found = resampling.ranked(df, ["a", "b"], rows_per_segment=50).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, len(values) + 1))
    order = lambda v: (v[0] is not None, v[0] or 0, v[1] is not None, v[1] or "")
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r["rank"])] == sorted(values, key=order)


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a " * 30), (2**60 + 1, "b " * 30), (2**60 + 1, "b " * 30), (None, None)], "doc_id long, text string").coalesce(1)
    found = resampling.resampled(rows, empty(spark), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in found) == [(0, 0), (0, 87), (2**60 + 1, 87), (2**60 + 1, 87)]
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert resampling.resampled(empty(spark), rows).count() == 0
    assert resampling.ranked(rows.where(F.lit(False)), ["doc_id"]).count() == 0

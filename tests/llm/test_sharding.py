import zlib

import numpy as np
import pytest

from tarmac.llm import jobs, sharding
from tests.llm.rows import empty, frame


@pytest.mark.parametrize("n,per_task", [(1000, 500_000), (1000, 20), (5, 500_000)])
def test_shards_are_even_and_slots_gapless(spark, n, per_task):
    df = frame(spark, ["same" if i % 3 else str(i) for i in range(n)])
    rows = sharding.shuffle_into_shards(df, ["doc_id", "text"], 7, rows_per_task=per_task).collect()
    assert sorted(r.doc_id for r in rows) == [3 * i for i in range(n)]
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_equal_rows_and_nulls(spark):
    df = spark.createDataFrame([(None, None)] * 50 + [(1, "x")] * 50, "doc_id long, text string")
    rows = sharding.shuffle_into_shards(df, ["doc_id", "text"], 4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(25)]
    assert sharding.shuffle_into_shards(empty(spark), ["doc_id"], 4).count() == 0
    clash = df.selectExpr("*", "'x' AS shard", "'y' AS slot")
    again = sharding.shuffle_into_shards(clash, clash.columns, 4)
    assert again.columns == ["doc_id", "text", "shard", "slot"] and {r.shard for r in again.collect()} == {0, 1, 2, 3}


def test_counts_follow_the_hypergeometric_distribution():
    drawn = [np.diff(sharding.communication_matrix({0: 30, 1: 70}, 4, seed)[0], prepend=0) for seed in range(400)]
    assert {int(d.sum()) for d in drawn} == {30}
    assert np.allclose(np.mean(drawn, 0), 7.5, atol=0.4)
    assert np.isclose(np.var([d[0] for d in drawn]), 30 * 0.25 * 0.75 * 70 / 99, rtol=0.25)  # variance without replacement
    beyond = sharding.communication_matrix({0: 900_000_000, 1: 2_100_000_001}, 24, 1)
    assert beyond[1][-1] == 2_100_000_001 and {int(x) for x in np.diff(beyond[0], prepend=0) + np.diff(beyond[1], prepend=0)} == {125_000_000, 125_000_001}


def test_order_is_random(spark):
    rows = sharding.shuffle_into_shards(frame(spark, [str(i) for i in range(2000)]), ["doc_id"], 2).collect()
    first = [r.doc_id for r in sorted(rows, key=lambda r: r.slot) if r.shard == 0]
    assert abs(np.corrcoef(np.arange(len(first)), first)[0, 1]) < 0.1


def test_parts_are_bounded_by_bytes(spark, monkeypatch):
    seen = []
    matrix = sharding.communication_matrix
    monkeypatch.setattr(sharding, "communication_matrix", lambda parts, *rest: seen.append(len(parts)) or matrix(parts, *rest))
    texts = [f"{i} " * 300 for i in range(400)]
    rows = sharding.shuffle_into_shards(frame(spark, texts), ["doc_id", "text"], 4, bytes_per_task=10_000).collect()
    assert {r.doc_id: r.text for r in rows} == {3 * i: t for i, t in enumerate(texts)}
    assert seen[0] > 30


def test_documents_go_to_shards_with_their_texts(spark, tmp_path, monkeypatch):
    given = []
    deal = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda docs, columns, shards: given.append(columns) or deal(docs, columns, shards))
    frame(spark, ["one", "zwölf", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_shards(spark, str(tmp_path)).collect()
    assert given == [["doc_id", "text"]]
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {0: (11, zlib.crc32(b"one")), 3: (14, zlib.crc32("zwölf".encode())), 6: (8, 0)}

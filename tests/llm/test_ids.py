"""Ids come back exactly, also where some rows have none, which turns numbers into floats in pandas."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.llm import decontamination, ngram_rules, packing, phrase_dedup, window_dedup

IDS = [2**60 + 1, 2**60 + 2, None, None, -5, 2**63 - 1]
TEXT = "a text of some words that is long enough to hold a window of ten or even of twenty words, so that all operators find it again"


def searched(df):
    tests = df.limit(1).select(F.lit("item").alias("item_id"), F.lit(TEXT).alias("text"))
    return decontamination.search_index(decontamination.build_index(df), tests)


def packed(df):
    return packing.pack(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=1 << 16)


# the first two order documents by whole numbers
@pytest.mark.parametrize(("operator", "kind"), [
    (phrase_dedup.without_repeated_strings, "long"), (window_dedup.without_repeated_windows, "long"), (searched, "long"), (searched, "string"), (packed, "long"), (packed, "string")])
def test_ids_beside_nulls(spark, operator, kind):
    df = spark.createDataFrame([(i, f"{TEXT} {n}") for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)
    found = operator(df.withColumn("doc_id", F.col("doc_id").cast(kind)))
    assert dict(found.dtypes)["doc_id"] == {"long": "bigint"}.get(kind, kind)
    whole = found.where("start = 0") if "start" in found.columns else found  # a packed document can be in pieces
    assert sorted(str(r.doc_id) for r in whole.collect()) == sorted(map(str, IDS))


def test_windows_repeated_among_rows_without_ids(spark):
    df = spark.createDataFrame([(None, f"{TEXT} {n}") for n in range(40)] + [(7, TEXT)], "doc_id long, text string")
    rows = window_dedup.without_repeated_windows(df, block_bytes=500).collect()
    assert sum(r.n_removed == 0 for r in rows) == 1 and len(rows) == 41


def test_trusted_ids_are_marked_alike_by_bitmaps_and_by_a_join(spark, monkeypatch):
    ids = [*range(-9, 40), 32768, 32769, 65536, 2**40, -2**40, None]
    texts = spark.createDataFrame([(i, "x") for i in ids], "id long, text string")
    chosen = spark.createDataFrame([(i,) for i in ids[::3] if i is not None] + [(5_000_000,)], "trusted_id long")
    want = {i: i in ids[::3] and i is not None for i in ids}
    assert {r.id: r.trusted for r in ngram_rules._marked(texts, chosen).collect()} == want
    monkeypatch.setattr(ngram_rules, "BITMAPS", 1)
    assert {r.id: r.trusted for r in ngram_rules._marked(texts, chosen).collect()} == want

"""The corpus jobs over whole tables: the checksums, counts and flags that they return, against plain Python."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import jobs
from tests.llm.rows import made_texts, sentence
from tests.llm.test_merkle import h, reference
from tests.llm.test_resampling import reference as resampled_reference
from tests.llm.test_simhash import reference_groups, reference_print
from tests.llm.test_substring_dedup import more_texts, removed_bytes, removed_words

TEXTS = made_texts(3, 90) + more_texts(5)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Made-up tables: documents with copies and odd texts, labels that follow how a text is written, and benchmark items from some documents."""
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(7)
    bad = [" ".join(w.upper() + "$$$" for w in sentence(rng, 70).split()) for _ in range(60)]
    rows = [(3 * i, t, [None, "en", "de"][i % 3], ["web", None][i % 2], len(t) if t is not None else None) for i, t in enumerate(TEXTS + bad)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    tables = {"documents": documents,
              "labels": documents.where("length(text) > 200").select("doc_id", (~F.col("text").contains("$$$")).cast("int").alias("quality"), F.lit(0).alias("toxic")),
              "benchmark": spark.createDataFrame([("q1", " ".join(TEXTS[2].split()[:30])), ("q2", sentence(rng, 12)), ("q3", None)], "item_id string, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder), rows


def test_manifest_proves_untouched_documents_only(spark, source):
    folder, rows = source
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {d: h(*map(part, (d, s, lang, n, t))) for d, t, lang, s, n in rows}
    want = reference([(lang, d, leaf[d]) for d, _, lang, _, _ in rows], 2)
    found = jobs.dataset_manifest(spark, folder).collect()
    assert len(found) == len(rows)
    langs, counts = {r[0]: r[2] for r in rows}, {r[0]: r[4] for r in rows}
    for r in found:
        subroot, root, path = want[langs[r.doc_id], r.doc_id, leaf[r.doc_id]]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[r.doc_id], subroot, root, h(*(a + b for a, b in path)))
        assert r.verified == (r.folded_root == root) == (crc32(str(r.doc_id).encode()) % 7 != 0 or counts[r.doc_id] is None)


def test_resampled_documents(spark, source):
    folder, rows = source
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in jobs.resampled_documents(spark, folder).collect()}
    assert found == resampled_reference({r[0]: r[1] for r in rows}, target, 5)


def test_digests_of_what_is_left(spark, source):
    folder, rows = source
    texts = [r[1] for r in rows]
    strings = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.unique_strings(spark, folder).collect()}
    assert strings == {d: (*x[:3], sha256(x[3]).hexdigest()) for d, x in removed_bytes(texts, 50).items()}
    windows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.unique_windows(spark, folder).collect()}
    assert windows == {d: (*x[:2], h(x[2])) for d, x in removed_words(texts, 20).items()}


def test_fingerprints_and_groups(spark, source):
    folder, rows = source
    prints = {r[0]: reference_print(r[1]) for r in rows}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_groups(spark, folder).collect()}
    groups = reference_groups(prints, 2)
    assert found == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


def test_pipeline_keeps_good_documents_once_and_without_benchmark_texts(spark, source):
    folder, rows = source
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(pieces.columns)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and not kept & {r[0] for r in rows if r[1] and "$$$" in r[1]}
    assert 6 not in kept  # holds a benchmark text
    copies = [3 * (90 + i) for i in range(6)]
    assert sum({3 * i, c} <= kept for i, c in enumerate(copies)) <= 1  # copies lose their lines, and one of the emptied documents stays
    good = {r[0] for r in rows if r[1] and 60 < len(r[1].split()) < 121 and r[0] < 270 and r[0] != 6}
    assert len(good & kept) > 0.8 * len(good)

"""The corpus jobs: each reads its tables from `source_dir`, applies one operator to all rows and returns a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    chat, compression_classifier, decontamination, line_dedup, merkle, ngram_rules, packing, phrase_dedup, projection_search, resampling, sharding, simhash,
    window_dedup,
)
from tarmac.llm.tables import saved, table

QUALITY_THRESHOLD = 0.7


def fit_quality(spark: SparkSession, source_dir: str) -> compression_classifier.CompressionModel:
    """The classifier fitted on labelled documents outside the held-out quarter."""
    labels = table(spark, source_dir, "labels").select(F.col("doc_id").alias("id"), "quality").where(~held_out("id"))
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    chosen = F.broadcast(compression_classifier.sample(labels, "quality", "id"))  # bounded: a few thousand ids
    return compression_classifier.fit(docs.join(chosen, docs["doc_id"] == chosen["id"]), label="quality")


def held_out(doc_id: str) -> F.Column:
    """Whether a document's label is kept from the fit, a quarter by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality by how it compresses with dictionaries of good and bad texts."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = compression_classifier.score(docs, fit_quality(spark, source_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by counting rules and by how much its n-grams resemble those of documents labelled good."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    ratios = ngram_rules.fit_ratios(docs, table(spark, source_dir, "labels").where("quality = 1"))
    return ngram_rules.judge(docs, ratios).drop("text")


def unique_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the 50-byte strings that an earlier document has."""
    found = phrase_dedup.without_repeated_strings(table(spark, source_dir, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark texts' ten-word windows in every document, with the words hit and the items found."""
    index = decontamination.build_index(table(spark, source_dir, "documents"))
    found = decontamination.search_index(index, table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens with even attention cost and no padding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, source_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unique_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leave out of every document the lines that repeat an earlier line of the corpus, exactly or but for one edit or word."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, removed="n_removed_lines")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 24 shards whose row counts differ by one at most."""
    dealt = sharding.shuffle_into_shards(table(spark, source_dir, "documents"), ["doc_id", "text"], 24)
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return dealt.select("doc_id", (F.length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unique_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the 20-word windows that occur earlier in the corpus."""
    found = window_dedup.without_repeated_windows(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render every logged conversation that isn't the beginning, or a copy, of another."""
    return chat.rendered(chat.maximal_conversations(table(spark, source_dir, "conversations")))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by differences of at most two bits."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest other vectors, by cosine, of every fiftieth vector among all of them."""
    return projection_search.nearest(table(spark, source_dir, "embeddings"), "vec_id % 50 = 0")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document part of the dataset's root digest, and show that a changed character count breaks the proof.

    One document in seven is checked with a count that is off by one; its proof must fail.
    """
    docs = table(spark, source_dir, "documents")
    leaf = merkle.digest(*(merkle.field(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    changed = merkle.digest(*(merkle.field(c) for c in ("doc_id", "source", "lang")), merkle.field(F.try_add("n_chars", F.lit(1))), merkle.field("text"))
    off = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = saved(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(off, changed).alias("changed")), "merkle-leaves")
    proven = merkle.manifest(leaves, "leaf", "lang", ["doc_id"]).withColumn("folded_root", merkle.folded(F.coalesce("changed", "leaf")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, preferring those that read like the benchmark's texts."""
    return resampling.resampled(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))

"""Quality rules: counts that rule a text out, then a hashed n-gram log-likelihood ratio against a trusted sample.

Single words and word pairs are hashed into a fixed number of buckets. Their shares in trusted texts
and in the whole corpus give each bucket a log ratio; a text's score is the mean over its n-grams, so
it doesn't depend on length, and every text is kept or not by the same threshold. All of it is built-in
column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BITMAPS = 16_384  # at most so many are broadcast, 64 MB


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _buckets(words: str, buckets: int) -> Column:
    """The bucket of every word, then of every pair of neighbours."""
    n, last = F.lit(buckets), F.size(words) - 1
    one = F.transform(words, lambda w: F.pmod(F.xxhash64(w), n).cast("int"))
    two = F.transform(words, lambda w, i: F.when(i < last, F.pmod(F.xxhash64(w, F.get(words, i + 1)), n).cast("int")))
    return F.concat(one, F.filter(two, F.isnotnull))


def _marked(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """`texts` with `trusted`: whether `chosen` has the row's id.

    Whole-number ids become bitmaps of 4 kB for 32,768 neighbouring ids each. Up to `BITMAPS` of them, 64 MB for
    half a billion dense ids, are sent to all tasks, so that no text moves. Ids of another type or scattered more widely are joined.
    """
    if isinstance(texts.schema["id"].dataType, T.IntegralType):
        bits = chosen.select(F.bitmap_bucket_number("trusted_id").alias("of"), F.bitmap_bit_position("trusted_id").alias("at"))
        if bits.select("of").distinct().count() <= BITMAPS:
            maps = bits.groupBy("of").agg(F.bitmap_construct_agg("at").alias("bits"))
            at = F.bitmap_bit_position("id")
            byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            bit = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
            return texts.join(F.broadcast(maps), F.bitmap_bucket_number("id") == F.col("of"), "left").withColumn("trusted", F.coalesce(bit, F.lit(False)))
    return texts.join(chosen, F.col("id") == F.col("trusted_id"), "left").withColumn("trusted", F.isnotnull("trusted_id"))


def fit_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int = 1 << 16) -> list[float]:
    """The log ratio of each bucket's share in trusted texts to its share in all of `docs`.

    `trusted` holds ids under `doc_id`; all of them count, as does every text for the corpus shares. One count is
    added to each bucket.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marked = _marked(texts, trusted.select(F.col(doc_id).alias("trusted_id")).dropna().distinct()).withColumn("words", words_of(F.col("text")))
    grams = marked.select(F.col("trusted").cast("int").alias("t"), F.explode(_buckets("words", buckets)).alias("bucket"))
    counts = {r.bucket: (r.t, r.n) for r in grams.groupBy("bucket").agg(F.sum("t").alias("t"), F.count(F.lit(1)).alias("n")).collect()}
    target, corpus = (sum(c[i] for c in counts.values()) + buckets for i in (0, 1))
    return [math.log((t + 1) / target) - math.log((n + 1) / corpus) for t, n in (counts.get(b, (0, 0)) for b in range(buckets))]


def _repeated_words() -> Column:
    """Words covered by the windows of three words whose starts are listed, ascending, in `starts`."""
    step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at + 3 - acc["end"])).alias("n"), (at + 3).alias("end"))
    return F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("end")), step, lambda acc: acc["n"].cast("long"))


def rule_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `words` and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; a null text has no words.

    base_failed marks texts of fewer than 50 words, and those with more than half of their words in repeated
    windows of three. Columns of these names that `docs` has are replaced.
    """
    names = ("words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "windows", "starts")
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    plain = reduce(lambda t, s: F.replace(t, F.lit(s), F.lit("")), SYMBOLS, raw)
    counted = docs.drop(*(n for n in names if n != text)).withColumns({
        "words": words_of(raw), "n_symbols": (F.length(raw) - F.length(plain)).cast("long"), "lines": lines})
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    windows = F.sort_array(F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    counted = counted.withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
                                   "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"), "windows": windows}).drop("lines")
    twice = lambda w, i: (w["hash"] == F.get("windows", i + 1)["hash"]) | (w["hash"] == F.get("windows", i - 1)["hash"])
    found = counted.withColumn("starts", F.sort_array(F.transform(F.filter("windows", lambda w, i: F.coalesce(twice(w, i), F.lit(False))), lambda w: w["at"])))
    found = found.withColumn("n_repeat_words", _repeated_words()).drop("windows", "starts")
    return found.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def judge(docs: DataFrame, ratios: list[float], text: str = "text", threshold: float = -0.08) -> DataFrame:
    """The columns of `rule_counts` without the words, with `score`, the mean log ratio of a text's n-grams (0 for none),
    and `kept`: the rules passed and the score reaches the threshold, which leaves good texts of rare subjects some room."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<float>")
    scored = rule_counts(docs, text).withColumn("grams", _buckets("words", len(ratios)))
    total = F.aggregate("grams", F.lit(0.0), lambda s, b: s + F.get(table, b))
    scored = scored.drop("score", "kept").withColumn("score", total / F.greatest(F.size("grams"), F.lit(1)))
    return scored.drop("words", "grams").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))

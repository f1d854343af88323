import random

from pyspark.sql import functions as F

from tarmac.llm import compression_classifier as classifier
from tests.llm.rows import empty, frame, sentence


def labelled(rng, n):
    """Made-up texts: good ones are plain sentences, bad ones shout or carry symbols."""
    good = [sentence(rng, rng.randint(20, 200)) for _ in range(n)]
    bad = [" ".join(w.upper() + "!!" if i % 2 else w + "$$$" for w in sentence(rng, rng.randint(20, 200)).split()) for i in range(n)]
    return [x for pair in zip(good, bad) for x in pair]


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    train = frame(spark, labelled(rng, 150)).withColumn("label", (F.col("doc_id") / 3 % 2 == 0).cast("int"))
    model = classifier.fit(train, dictionary_bytes=20_000)
    scored = classifier.score(frame(spark, labelled(rng, 60)), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id // 3 % 2 == 0) for r in scored]
    assert sum(right) / len(right) > 0.95


def test_odd_rows_and_missing_labels(spark):
    df = frame(spark, [None, "", "x", "word " * 50_000]).withColumn("score", F.lit("clash"))
    one_sided = classifier.fit(df.withColumn("label", F.lit(1)))
    none = classifier.fit(empty(spark).withColumn("label", F.lit(1)))
    for model in (one_sided, none):
        rows = classifier.score(df, model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert classifier.score(empty(spark), none).count() == 0


def test_sample_is_bounded_per_label(spark):
    labels = spark.range(100).select("id", F.when(F.col("id") < 90, F.lit(1)).when(F.col("id") < 95, F.lit(0)).alias("quality"))
    counts = {r.quality: r["count"] for r in classifier.sample(labels, "quality", "id", max_rows=20).groupBy("quality").count().collect()}
    assert counts == {1: 20, 0: 5}

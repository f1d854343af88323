"""Small documents made up for the tests, with copies, near copies, empty, null and very long texts."""

import random

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORDS = "the of and river stone Über naïve Straße light 7 x2 carry under? blue; table, night. morning Evening 雨 door".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (rng.choice("abcdefgh") * rng.randint(0, 3)) for _ in range(n))


def made_texts(seed: int = 1, n: int = 60) -> list:
    rng = random.Random(seed)
    shared = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(n)]
    texts += texts[:6] + [t + " tail" for t in texts[6:12]] + [sentence(rng, 8) + "\n" + shared + "\n" + sentence(rng, 9) for _ in range(6)]
    texts += [None, "", " \t\n", "a", "Re. " * 400, sentence(rng, 9000), "\x1c odd space\u0085", "ab" * 300, shared]
    return texts


def frame(spark: SparkSession, texts: list, shuffle: int = 3):
    """The texts as rows with ids, in mixed order, with further columns whose names clash with those of the operators."""
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, start int").repartition(shuffle)


def empty(spark: SparkSession):
    return frame(spark, ["x"]).where(F.lit(False))

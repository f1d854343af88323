import random
import re
from collections import Counter

from tarmac.llm import ngram_rules
from tests.llm.rows import empty, frame, made_texts, sentence


def reference(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = made_texts() + ["a\n\n \na\nb a\n a", "<b> #1 & 100% | $5*", *(" ".join(rng.choice("abc") for _ in range(n)) for n in range(2, 90, 7))]
    rows = ngram_rules.rule_counts(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {3 * i: reference(t) for i, t in enumerate(texts)}


def test_texts_unlike_the_trusted_ones_are_left_out(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 80) if i % 2 else " ".join(w.upper() + "$$$" for w in sentence(rng, 80).split()) for i in range(360)]
    df = frame(spark, texts)
    ratios = ngram_rules.fit_ratios(df, df.where("doc_id % 2 = 1 AND doc_id < 600"), buckets=4096)
    kept = {r.doc_id: r.kept for r in ngram_rules.judge(df, ratios).collect()}
    assert kept == {3 * i: i % 2 == 1 for i in range(360)}


def test_empty_tables_and_texts(spark):
    ratios = ngram_rules.fit_ratios(empty(spark), empty(spark), buckets=16)
    assert ratios == [0.0] * 16
    rows = ngram_rules.judge(frame(spark, [None, "", "one"]), ratios).collect()
    assert [(r.score, r.kept) for r in rows] == [(0.0, False)] * 3


def test_all_trusted_texts_count(spark):
    df = spark.range(30_000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text")
    assert ngram_rules.fit_ratios(df, df, buckets=16) == [0.0] * 16  # the trusted texts are the corpus

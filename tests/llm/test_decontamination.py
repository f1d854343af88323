import re

from pyspark.sql import functions as F

from tarmac.llm import decontamination
from tests.llm.rows import empty, frame, made_texts


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def reference(texts, tests, width=10):
    out = {}
    for i, text in enumerate(texts):
        w, hit, items = words(text), set(), set()
        for name, test in tests:
            t = words(test)
            n = min(width, len(t))
            wanted = {tuple(t[j:j + n]) for j in range(len(t) - n + 1)} if n else set()
            for j in range(len(w) - n + 1 if n else 0):
                if tuple(w[j:j + n]) in wanted:
                    hit |= set(range(j, j + n))
                    items.add(name)
        out[3 * i] = (len(w), len(hit), sorted(items))
    return out


def found(df):
    return {r.doc_id: (r.n_words, sum(b - a for a, b in r.spans), list(r["items"])) for r in df.collect()}


def queries_from(texts):
    w = texts[-1].split()
    return [("long", " ".join(w[5:30])), ("short", "Re. re"), ("one", texts[3]), ("upper", " ".join(w[20:34]).upper()), ("none", "?!"), ("absent", "words that occur nowhere at all"), ("same", " ".join(w[5:30]))]


def test_matches_agree_with_brute_force(spark):
    texts = made_texts()
    tests = queries_from(texts)
    items = spark.createDataFrame([*tests, (None, "the"), ("null", None)], "item_id string, text string")
    want = reference(texts, tests)
    for index in (decontamination.build_index(frame(spark, texts)), decontamination.build_index(frame(spark, texts), block_bytes=500)):
        assert found(decontamination.search_index(index, items)) == want
    assert found(decontamination.search_index(index, items, query_bytes=150)) == want  # several blocks of queries
    assert sum(bool(v[2]) for v in want.values()) > 5


def test_near_matches_have_all_words_close_by(spark):
    texts = ["five small boats left the quiet harbour today", "today the harbour was quiet as five boats left", "boats " + "x " * 40 + "left the harbour"]
    items = spark.createDataFrame([("a", "boats left harbour")], "item_id string, text string")
    rows = decontamination.search_index(decontamination.build_index(frame(spark, texts)), items).collect()
    assert {r.doc_id: (list(r["items"]), list(r.near_items)) for r in rows} == {0: ([], ["a"]), 3: ([], ["a"]), 6: ([], [])}


def test_clean_documents_stay(spark):
    df = frame(spark, ["a b c d", "e f g", None, ""])
    items = spark.createDataFrame([("i", "B c")], "item_id string, text string")
    kept = decontamination.without_contaminated(df, items)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [3, 6, 9]
    assert decontamination.without_contaminated(df, items.limit(0)).count() == 4
    assert decontamination.without_contaminated(empty(spark), items).count() == 0


def test_blocks_of_late_partitions_are_searched(spark):
    texts = made_texts()
    tests = queries_from(texts)
    items = spark.createDataFrame(tests, "item_id string, text string")
    index = decontamination.build_index(frame(spark, texts), block_bytes=500)
    late = index.withColumn("block", F.col("block") + (100_000 << 32))
    for query_bytes in (16_000_000, 150):
        assert found(decontamination.search_index(late, items, query_bytes=query_bytes)) == reference(texts, tests)


def test_clean_rows_without_or_with_repeated_ids_stay(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "d e"), (1, "b c"), (1, "f")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "b c")], "item_id string, text string")
    assert sorted(r.text for r in decontamination.without_contaminated(df, items).collect()) == ["d e", "f"]

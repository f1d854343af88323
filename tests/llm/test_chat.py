from tarmac.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, k int"


def logs(spark, talks):
    """Invented chat turns, (conversation, texts) each, with a further column whose name clashes."""
    return spark.createDataFrame([(c, i, ("user", "assistant")[i % 2], t, 9) for c, texts in talks for i, t in enumerate(texts)], SCHEMA).repartition(4)


def test_only_the_longest_snapshots_stay(spark):
    talks = [(1, ["hi"]), (2, ["hi", "hello"]), (3, ["hi", "hello", "bye"]), (4, ["hi", "no"]), (5, ["hi", "hello", "bye"]), (6, ["hello"]), (7, ["a", None]), (8, ["a"]), (9, ["hihello"])]
    kept = {r.conv_id: r.n_turns for r in chat.maximal_conversations(logs(spark, talks)).collect()}
    assert kept == {3: 3, 4: 2, 6: 1, 7: 2, 9: 1}


def test_rendering_order_repeats_and_nulls(spark):
    # invented turns: out of order, repeated, with ties and nulls
    rows = [(1, 2, "user", "c", 0), (1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 1), (1, 1, None, None, 0), (None, 0, "user", "z", 0)]
    got = {r.conv_id: r.text for r in chat.rendered(chat.maximal_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got[1] == "<|user|>\na\n<|end|>\n<||>\n\n<|end|>\n<|assistant|>\nb\n<|end|>\n<|user|>\nc\n<|end|>\n"
    assert got[None] == "<|user|>\nz\n<|end|>\n"


def test_empty_table(spark):
    assert chat.rendered(chat.maximal_conversations(logs(spark, [(1, ["x"])]).limit(0))).count() == 0

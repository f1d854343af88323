import random
import time

from tarmac.llm import line_dedup
from tarmac.operators.graph import connected_components
from tests.llm.rows import empty, frame, sentence


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        p = rng.randrange(len(line))
        line = line[:p] + rng.choice(["", "é", line[p] + "z"]) + line[p + 1:]
    return line


def near(a: str, b: str, edits: int) -> bool:
    v, w = a.split(" "), b.split(" ")
    return (abs(len(a) - len(b)) <= edits and edit_distance(a, b) <= edits) or (min(len(v), len(w)) >= 8 and abs(len(v) - len(w)) <= 1 and edit_distance(v, w) <= 1)


def reference(texts: list, edits: int, min_chars: int) -> dict:
    places = [(i, at, line) for i, t in enumerate(texts) if t is not None for at, line in enumerate(t.split("\n")) if any(c.isalnum() for c in line)]
    classes = {line: line for _, _, line in places}
    lines = sorted(classes)

    def root(x):
        while classes[x] != x:
            x = classes[x]
        return x

    for i, a in enumerate(lines):
        for b in lines[:i]:
            if min(len(a), len(b)) >= min_chars and root(a) != root(b) and near(a, b, edits):
                classes[root(a)] = root(b)
    seen, gone = set(), set()
    for i, at, line in places:
        if root(line) in seen:
            gone.add((i, at))
        seen.add(root(line))
    return {3 * i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone) for i, t in enumerate(texts)}


def made_lines(rng: random.Random) -> list:
    base = [sentence(rng, 4) for _ in range(25)]
    lines = base + [changed(rng, rng.choice(base), rng.randint(0, 3)) for _ in range(90)] + ["short", "", "short"]
    lines += [f"{base[0]} page {n}" for n in range(40)]
    rng.shuffle(lines)
    return ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)] + [None, "", lines[0], lines[0]]


def test_kept_lines_match_brute_force(spark, monkeypatch):
    for edits, group in ((1, 64), (2, 5), (1, 3)):
        monkeypatch.setattr(line_dedup, "PAIRED_GROUP", group)  # small groups force repeated splitting
        texts = made_lines(random.Random(edits + group))
        df = frame(spark, texts)
        kept = line_dedup.without_repeated_lines(df, edits=edits, min_chars=12)
        assert kept.columns == df.columns
        assert {r.doc_id: r.text for r in kept.collect()} == reference(texts, edits, 12)


def test_counts_and_empty_table(spark):
    line = "a line that is long enough to be compared with the other lines"
    rows = line_dedup.without_repeated_lines(frame(spark, [f"x\n{line}", f"{line}\n{line}!", None]), removed="gone").collect()
    assert {r.doc_id: (r.text, r.gone) for r in rows} == {0: (f"x\n{line}", 0), 3: ("", 2), 6: (None, 0)}
    assert line_dedup.without_repeated_lines(empty(spark)).count() == 0


def test_lines_with_one_word_changed_are_repeats(spark):
    line = "The town council will meet again on Monday to discuss the new bridge over the river"
    texts = [line, line.replace("Monday", "Wednesday"), line.replace("new ", ""), line.replace("bridge", "old railway bridge"), line.replace("council", "orchestra").replace("bridge", "concert hall")]
    rows = line_dedup.without_repeated_lines(frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: line, 3: "", 6: "", 9: texts[3], 12: texts[4]}


def test_short_lines_are_removed_when_equal(spark):
    rows = line_dedup.without_repeated_lines(frame(spark, ["Share this\n\n--\nPage 1", "Share this\n\n--\nPage 2"])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "Share this\n\n--\nPage 1", 3: "\n--\nPage 2"}


def test_large_group_that_differs_in_one_place(spark):
    start, end = "a line that is the same at its beginning ", " and at its end"
    texts = [start + chr(0x4E00 + i) + end for i in range(line_dedup.PAIRED_GROUP + 6)] + [start + chr(0x4E05) + "x" + end]
    links = line_dedup._links(spark.createDataFrame(list(enumerate(texts)), "hash long, line string"), 1)
    assert connected_components(links).select("component").distinct().count() == 1
    assert connected_components(links).count() == len(texts)


def test_long_texts_are_split_once(spark):
    rng = random.Random(8)
    base = [sentence(rng, 9) + f" {i}" for i in range(6000)]
    df = spark.createDataFrame([(1, "\n".join(base)), (2, "\n".join(b if i % 3 else b[::-1] for i, b in enumerate(base)))], "doc_id long, text string")
    start = time.monotonic()
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(df, removed="gone").collect()}
    assert (rows[1].gone, rows[2].gone) == (0, 4000) and rows[2].text == "\n".join(b[::-1] for b in base[::3])
    assert time.monotonic() - start < 120  # splitting the text again for every line takes far longer


def test_keys_of_lines_are_dealt_out_once(spark, monkeypatch):
    plans, saved = {}, line_dedup.saved

    def noted(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(line_dedup, "saved", noted)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # such plans show which exchanges are used again
    try:
        line_dedup.repeated_lines(frame(spark, made_lines(random.Random(3))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plans["line-texts"].count("Generate explode") == 1

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tarmac.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_tree(leaves: list, fanout: int) -> tuple:
    """The root and each leaf's siblings, level by level."""
    nodes, at, path = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p - p % fanout
            path[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + fanout])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [p // fanout for p in at]
    return nodes[0], path


def reference(rows: list, fanout: int) -> dict:
    """{(part, key, leaf): (subroot, root, path)} for rows without repeats."""
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    trees = {p: reference_tree([leaf for _, leaf in ls], fanout) for p, ls in parts.items()}
    root, upper = reference_tree([t[0] for t in trees.values()], fanout)
    return {(p, *row): (trees[p][0], root, below + above) for (p, ls), above in zip(parts.items(), upper, strict=True)
            for row, below in zip(ls, trees[p][1], strict=True)}


@pytest.mark.parametrize(("fanout", "levels"), [(2, 4), (2, 1), (3, 2)])
def test_roots_and_siblings_match_a_tree_built_node_by_node(spark, fanout, levels):
    sizes = {None: 3, "": 1, "en": 70, "de": 16, "über": 17, "fr": 2}
    rows = [(part, i * 7 % 1009, h(str(part), str(i))) for part, n in sizes.items() for i in range(n)] + [("en", None, h("no key"))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "part string, key long, leaf string, node string").repartition(5)
    found = merkle.manifest(df, "leaf", "part", ["key"], fanout, levels).withColumn("again", merkle.folded("leaf")).collect()
    want = reference(rows, fanout)
    assert {(r.part, r.key, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == want
    assert len(found) == len(rows) and all(r.again == r.root and r.node == "x" for r in found)


def test_repeated_rows_one_row_and_no_rows(spark):
    df = spark.createDataFrame([("a", 1, h("x"))] * 5, "part string, key long, leaf string")
    found = merkle.manifest(df, "leaf", "part", ["key"]).withColumn("again", merkle.folded("leaf")).collect()
    assert len(found) == 5 and all(r.again == r.root == reference_tree([h("x")] * 5, 2)[0] for r in found)
    alone = merkle.manifest(df.limit(1), "leaf", "part", ["key"]).first()
    assert (alone.root, alone.subroot, alone.path) == (h("x"), h("x"), [])
    assert merkle.manifest(df.where(F.lit(False)), "leaf", "part", ["key"]).count() == 0


def test_fields_cannot_run_into_each_other(spark):
    df = spark.createDataFrame([("ü", None, 12), ("", "-", None)], "a string, b string, c long")
    assert [r[0] for r in df.select(F.concat(*(merkle.field(c) for c in df.columns))).collect()] == ["2:ü-2:12", "0:1:--"]


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    df = spark.range(40).select(F.lit("a").alias("part"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = merkle.manifest(df, "leaf", "part", ["id"]).withColumn("other", merkle.folded(F.sha2("leaf", 256)))
    assert found.where("other = root").count() == 0

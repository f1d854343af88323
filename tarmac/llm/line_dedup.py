"""Removal of repeated lines, exact or within a few edits, by a segment-partition join.

If two lines differ by at most `edits` edits and one is split into `edits + 1` segments, some segment
stands unchanged in the other, displaced by no more than the edits allow. So every line is filed under
its own segments and looked up under the substrings that could be a segment of a line as long or
slightly shorter. Lines that meet nowhere are settled by that one shuffle of hashes. For the others the
texts are fetched and compared with the edit distance computed in a band around the diagonal. Where
many lines share a segment, as with a boilerplate phrase, what is left of them is split and looked up
again, so no group is ever paired in full.

The same join runs on characters and on words: a line whose words are each replaced by one character of
their hash is a short text in which a changed word, date or number is one edit, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved
from tarmac.operators.graph import connected_components

PAIRED_GROUP = 64  # groups up to this size are compared pair by pair
MIN_WORDS = 8  # in lines of fewer words, one word can be most of what they say


def _probes(line: Column, edits: int, deltas: list[int]) -> list[Column]:
    """Structs (key, delta, own, rest) of the substrings at which `line` can meet a line `delta` characters shorter.

    `own` marks the line's own segments; `rest` is the line without the substring. Substring places
    follow from how many edits can lie before and after a matching segment.
    """
    out = []
    for delta in deltas:
        length = F.length(line) - delta
        for i in range(edits + 1):
            begin, end = (F.floor(length * x / (edits + 1)).cast("int") for x in (i, i + 1))
            for shift in range(max(-i, delta - edits + i), min(i, delta + edits - i) + 1):
                at = begin + shift
                out.append(F.when((length > edits) & (at >= 0) & (at + end - begin <= F.length(line)), F.struct(
                    F.xxhash64(length, F.lit(i), F.substring(line, at + 1, end - begin)).alias("key"), F.lit(delta).alias("delta"), F.lit(delta == 0 and shift == 0).alias("own"),
                    F.concat(F.substring(line, F.lit(1), at), F.substring(line, at + end - begin + 1, F.length(line))).alias("rest"))))
    return out


def _word_keys(words: Column) -> list[Column]:
    """Keys of which two lines share one if they differ in at most one word: the first and last half of their words, as many or one fewer."""
    keys = []
    for length in (F.size(words), F.size(words) - 1):
        half = F.floor(length / 2).cast("int")
        for i, (start, n) in enumerate(((F.lit(1), half), (half - length, length - half))):  # below 0, places count from the end
            keys.append(F.when(F.size(words) >= MIN_WORDS, F.xxhash64(length, F.lit(i), F.slice(words, start, n))))
    return keys


def _lines_at(text: Column | str, places: Column | str) -> Column:
    """The lines of a text at the given numbers. The text is split once, as the argument of the outer step, and not for each line."""
    return F.get(F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(places, lambda at: F.get(lines, at))), F.lit(0))


def _occurrences(docs: DataFrame, text: str) -> DataFrame:
    """(row, id, at, line, hash) of every line with a letter or digit; row identifies the document by its id and text."""
    lines = docs.select("row", "id", F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("hash", F.xxhash64("line"))


def _word_marks(line: Column) -> Column:
    """The line with one character beyond U+FFFF, by hash, for each word; null for lines of few words."""
    words = F.split(line, " ")
    codes = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.when(F.size(words) >= MIN_WORDS, F.decode(F.unhex(F.array_join(codes, "")), "UTF-32"))


def _last_links(met: DataFrame, edits: int) -> DataFrame:
    """Links in groups whose own lines differ in no more characters than the edits allow."""
    own = met.where("own")
    first = own.groupBy("key").agg(F.min("hash").alias("src"))
    alike = own.join(first, "key").select("src", F.col("hash").alias("dst"))
    # a longer line near one of them has a character of its rest, unless all that is left of both can be changed
    marks = F.array_distinct(F.split("rest", ""))
    a = own.select("key", F.col("hash").alias("src"), F.col("line").alias("a"), F.explode(F.array_union(marks, F.array(F.lit("")))).alias("mark"))
    b = met.where("NOT own").select("key", F.col("hash").alias("dst"), F.col("line").alias("b"), F.explode(
        F.when(F.length("rest") <= edits, F.array(F.lit(""))).otherwise(F.array_remove(marks, ""))).alias("mark"))
    near = a.join(b, ["key", "mark"]).where(F.levenshtein("a", "b", edits) >= 0)
    return alike.unionByName(near.select("src", "dst")).distinct()


def _links(lines: DataFrame, edits: int) -> DataFrame:
    """(src, dst) hashes of lines that connect all of `lines` (hash, line) within the edit distance."""
    met = lines.select("hash", "line", F.explode(F.filter(F.array(*_probes(F.col("line"), edits, list(range(edits + 1)))), F.isnotnull)).alias("p")).select("hash", "line", "p.*")
    links = []
    while True:
        met = saved(met, "line-segments")
        groups = met.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("hash").alias("least"), F.max("hash").alias("most")).where("least <> most")
        crowds = saved(groups.where(F.col("n") > PAIRED_GROUP).select("key"), "line-crowds")
        pairs = groups.where(F.col("n") <= PAIRED_GROUP).select("key")
        own = met.where("own").join(pairs, "key").select("key", F.col("hash").alias("src"), F.col("line").alias("a"))
        other = met.select("key", F.col("hash").alias("dst"), F.col("line").alias("b"))
        near = own.join(other, "key").where("src <> dst").where(F.levenshtein("a", "b", edits) >= 0)
        crowded = met.join(crowds, "key")
        last = _last_links(crowded.where(F.length("rest") - F.col("delta") <= edits), edits)
        found = near.select("src", "dst").unionByName(last).distinct()
        # those of split groups are written at once, so no plan grows with the number of times that groups are split
        links.append(saved(found, "line-links") if links else found)
        crowded = crowded.where(F.length("rest") - F.col("delta") > edits)
        if crowded.isEmpty():
            break
        deeper = []
        for delta in range(edits + 1):
            probes = F.filter(F.array(*_probes(F.col("rest"), edits, [delta])), F.isnotnull)
            part = crowded.where(F.col("delta") == delta).select("hash", "line", F.col("key").alias("parent"), F.col("own").alias("parent_own"), F.explode(probes).alias("p"))
            deeper.append(part.select("hash", "line", F.xxhash64("parent", "p.key").alias("key"), "p.delta", (F.col("parent_own") & F.col("p.own")).alias("own"), "p.rest"))
        met = deeper[0]
        for part in deeper[1:]:
            met = met.unionByName(part)
    out = links[0]
    for part in links[1:]:
        out = out.unionByName(part)
    return out.distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 1, min_chars: int = 30) -> DataFrame:
    """(row, repeated): for each document with repeated lines, its key (see `with_row_key`) and their numbers from 0.

    A line is repeated if it belongs to the class of a line that comes earlier, by doc_id and place. Equal lines
    are a class; those of at least `min_chars` characters are also linked by steps of at most `edits` edits or, with
    `MIN_WORDS` words or more, of one word changed, added or left out. Lines without a letter or digit never count.
    Documents without an id come first; equal rows are one document.
    """
    keyed = with_row_key(docs, doc_id, text).select("row", F.col(doc_id).alias("id"), F.col(text).alias("text"))
    lines = _occurrences(keyed, "text").withColumn("compared", F.when(F.length("line") >= min_chars, F.col("line")))
    lines = lines.withColumn("words", F.split("compared", " "))
    probes = _probes(F.col("compared"), edits, list(range(edits + 1)))
    keys = {f"key{i}": key for i, key in enumerate([*(p["key"] for p in probes), *_word_keys(F.col("words"))])}
    # copies are put together before anything is filed, so a common line counts once under its keys
    first = saved(lines.select("hash", "id", "row", "at", *(key.alias(k) for k, key in keys.items())).groupBy("hash").agg(
        F.min(F.struct("id", "row", "at")).alias("first"), F.count(F.lit(1)).alias("n"), *(F.max(k).alias(k) for k in keys)), "line-classes")
    # the join below would add these conditions to its own side only, and `filed` would be dealt out twice
    filed = first.select("hash", F.explode(F.array(*keys)).alias("key")).where("hash IS NOT NULL AND key IS NOT NULL").repartition("key")
    shared = filed.groupBy("key").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least <> most").select("key")
    # keys are unique in `shared`; unlike a semi-join, this join leaves the exchange of `filed` as it is, for both to use
    meeting = filed.join(shared, "key").select("hash").distinct()
    places = first.join(meeting, "hash").groupBy("first.row").agg(F.collect_list(F.struct("first.at", "hash")).alias("places"))
    fetched = keyed.join(places, "row").dropDuplicates(["row"]).withColumn("lines", _lines_at("text", F.col("places.at")))
    texts = saved(fetched.select(F.inline(F.arrays_zip(F.col("places.hash").alias("hash"), F.col("lines").alias("line")))), "line-texts")
    by_words = texts.select("hash", _word_marks(F.col("line")).alias("line")).dropna()
    # word marks lie beyond the characters of nearly all texts, so both kinds can be linked at once
    links = _links(texts.unionByName(by_words), 1) if edits == 1 else _links(texts, edits).unionByName(_links(by_words, 1))
    classes = connected_components(links).withColumnRenamed("node", "hash")
    named = first.join(classes, "hash", "left").withColumn("class", F.coalesce("component", "hash"))
    # only classes with more than one line in all matter from here
    kept = named.groupBy("class").agg(F.min("first").alias("kept"), F.sum("n").alias("lines")).where("lines > 1")
    several = named.join(kept, "class").select("hash", "kept")
    place = F.struct("id", "row", "at")
    return lines.select("id", "row", "at", "hash").join(several, "hash").where(~place.eqNullSafe(F.col("kept"))).groupBy("row").agg(
        F.collect_set("at").alias("repeated"))


def with_row_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `row`, a hash of the id and the text, which holds for rows without an id too."""
    return docs.withColumn("row", F.xxhash64(doc_id, text))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 1, min_chars: int = 30, removed: str | None = None) -> DataFrame:
    """The documents with their repeated lines left out of `text`; all documents and columns stay.

    With `removed`, that column tells how many lines went. Null texts stay null, and a document of
    repeated lines only has an empty text.
    """
    gone = repeated_lines(docs, doc_id, text, edits, min_chars).select(F.col("row").alias("__row"), F.col("repeated").alias("__repeated"))
    joined = docs.withColumn("__key", F.xxhash64(doc_id, text)).join(gone, F.col("__key") == F.col("__row"), "left")
    others = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), "__repeated")
    kept = F.array_join(_lines_at(text, others), "\n")
    columns = [F.when(F.col("__repeated").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in docs.columns if c != removed]
    return joined.select(*columns, *([F.coalesce(F.size("__repeated"), F.lit(0)).cast("long").alias(removed)] if removed else []))

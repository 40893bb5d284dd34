"""Near-equal lines across documents by a segment-partition edit join.

A line is dropped when an earlier line equals it or, from `MIN_CHARS` characters on, when an earlier line that stays
differs from it by one edit. So every dropped line still has its like somewhere.
One edit leaves all but one of a line's `SEGMENTS` segments as they are, so two such lines share a key made of the
other segments. The segments are laid out for a given length, so each line looks for partners of its own length and
of one character less.
Lines that share a key are verified with Spark's banded edit distance. Where more lines share a key than they
have characters (lines made from one template), comparing them in pairs would cost more than listing what each
becomes without one character of the segment left out, so these lists decide there: no pairs are formed.
Either way the result is a table of meetings, each a few lines that differ by one edit; rounds over it settle who stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import staged

MAX_EDITS = 1
# One more than the edits would do; the third makes keys of two segments, which few unrelated lines share.
SEGMENTS = MAX_EDITS + 2
# One edit makes another word of a shorter line, so only equal ones are repeats there.
MIN_CHARS = 25
# Up to so many shared keys are sent to every executor (16 MB); more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a letter or digit, trimmed: `place` orders them by document (null ids last) and line number."""
    return (docs.select("doc_id", _document().alias("document"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).filter(F.col("line").rlike(r"[\p{L}\p{N}]"))
            .select("line", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "document", "at").alias("place")))


def _keys(line: Column) -> Column:
    """Keys for partners of the same length and of one character less, one for each segment left out.

    `start` and `rest` are the numbers of characters before and after that segment.
    """
    def key(shorter: int, segment: int) -> Column:
        base = F.char_length(line) - shorter
        start, end = F.floor(base * segment / SEGMENTS).cast("int"), F.floor(base * (segment + 1) / SEGMENTS).cast("int")
        rest = base - end
        hashed = F.xxhash64(base, F.lit(segment), F.substring(line, F.lit(1), start), F.right(line, rest))
        return F.struct(hashed.alias("key"), F.lit(shorter).alias("shorter"), start.alias("start"), rest.alias("rest"))

    return F.array(*[key(shorter, segment) for shorter in range(MAX_EDITS + 1) for segment in range(SEGMENTS)])


def _digest(line: str) -> list[Column]:
    return [F.xxhash64(line).alias("x"), F.xxhash64(F.lit("second"), line).alias("y")]


def _picked(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _meetings_in_pairs(members: DataFrame) -> DataFrame:
    """Meetings of two lines, found by comparing all lines of a key."""
    earlier = members.select(F.col("key").alias("k"), F.col("line").alias("other"), F.col("first").alias("before"))
    pairs = (members.join(earlier, (F.col("key") == F.col("k")) & (F.col("before") < F.col("first")) & (F.col("line") != F.col("other")))
             .filter(F.levenshtein("line", "other", MAX_EDITS) >= 0))
    both = F.array(F.struct(*_digest("line"), F.col("first").alias("first")), F.struct(*_digest("other"), F.col("before").alias("first")))
    return pairs.select(F.xxhash64("line", "other").alias("v"), F.xxhash64("other", "line").alias("w"),
                        F.lit(None).cast("boolean").alias("longer"), F.inline(both))


def _meetings_by_deletion(members: DataFrame) -> DataFrame:
    """Meetings of lines of the same key, found by what is left of the segment without one character.

    Lines of one length that agree without the character at one place differ in that character alone. A line
    that without some character equals a shorter one differs from it by that character alone: there `longer` tells
    the two sides apart.
    """
    segment = F.col("segment")
    def left(kind: str, longer: Column, place: Column, text: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(kind), "key", place, text).alias("v"), F.xxhash64(F.lit(kind), text, place, "key").alias("w"),
                        longer.alias("longer"))

    def without(i: Column) -> Column:
        return F.concat(F.substring(segment, F.lit(1), i - 1), F.substring(segment, i + 1, F.char_length(segment)))

    places, anywhere = F.sequence(F.lit(1), F.char_length(segment)), F.lit(0)
    equal_length = F.concat(F.transform(places, lambda i: left("replaced", F.lit(None).cast("boolean"), i, without(i))),
                            F.array(left("removed", F.lit(False), anywhere, segment)))
    one_more = F.transform(places, lambda i: left("removed", F.lit(True), anywhere, without(i)))
    inside = F.substring("line", F.col("start") + 1, F.char_length("line") - F.col("start") - F.col("rest"))
    listed = members.withColumn("segment", inside).select(
        *_digest("line"), "first", F.inline(F.when(F.col("shorter") == 0, equal_length).otherwise(one_more)))
    group = Window.partitionBy("v", "w")
    met = F.when(F.col("longer").isNull(), F.min("first").over(group) < F.max("first").over(group)).otherwise(
        F.min("longer").over(group) < F.max("longer").over(group))
    return listed.withColumn("met", met).filter("met").select("v", "w", "longer", "x", "y", "first")


def _round(meetings: DataFrame) -> DataFrame:
    """Settles `stays` (null: open) of each line that meets an earlier line that stays, or no earlier open one."""
    group, line, longer = Window.partitionBy("v", "w"), Window.partitionBy("x", "y"), F.col("longer")

    def meets_earlier(state: Column) -> Column:
        def first_of(side: Column) -> Column:
            return F.min(F.when(state & side, F.col("first"))).over(group)

        partner = F.when(longer.isNull(), first_of(F.lit(True))).when(longer, first_of(~longer)).otherwise(first_of(longer))
        return F.coalesce(partner < F.col("first"), F.lit(False))

    seen = meetings.withColumn("beaten", meets_earlier(F.col("stays").isNotNull())).withColumn("waits", meets_earlier(F.col("stays").isNull()))
    verdict = F.when(F.bool_or("beaten").over(line), False).when(~F.bool_or("waits").over(line), True)
    return seen.withColumn("stays", F.coalesce("stays", verdict)).drop("beaten", "waits")


def near_lines(lines: DataFrame) -> DataFrame:
    """Digests (x, y) of the distinct lines that differ by one edit from a line that stays and has an earlier first place.

    Both have at least `MIN_CHARS` characters. Lines are settled in rounds, as whether one stays may hang on an
    earlier one; a chain of lines takes as many rounds as its verdicts hang on each other.
    """
    keyed = lines.filter(F.char_length("line") >= MIN_CHARS).select("line", "place", F.inline(_keys(F.col("line"))))
    ids = keyed.select("key", F.xxhash64("line").alias("id")).groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = staged(ids.filter("low <> high").select(F.col("key").alias("shared")), "shared-keys")
    members = staged(keyed.join(_picked(shared), F.col("key") == F.col("shared")).groupBy("key", "shorter", "start", "rest", "line")
                     .agg(F.min("place").alias("first")), "members")
    crowded = staged(members.groupBy("key").agg(F.count("*").alias("n"), F.max(F.char_length("line")).alias("chars"))
                     .filter("n > chars").select(F.col("key").alias("crowded")), "crowded-keys")
    crowded, is_crowded = _picked(crowded), F.col("key") == F.col("crowded")
    meetings = (_meetings_in_pairs(members.join(crowded, is_crowded, "left_anti"))
                .unionByName(_meetings_by_deletion(members.join(crowded, is_crowded, "left_semi"))).withColumn("stays", F.lit(None).cast("boolean")))
    dropped = []
    while True:
        meetings = staged(_round(meetings), "meetings")
        dropped.append(meetings.filter("not stays").select("x", "y"))
        if meetings.filter("stays is null").isEmpty():
            return reduce(DataFrame.union, dropped).distinct()
        meetings = meetings.filter("stays is null or stays")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_lines, n_dropped, dropped (line numbers from 0), document.

    Lines of any length are compared, without the white space around them; lines without a letter or digit stay. The
    first place of a line stays unless a line that stays there is even earlier and differs by one edit, and both have at
    least `MIN_CHARS` characters; places are ordered by document id, null last, and line number. Null and empty texts have no lines; repeated rows get equal answers; an empty table gives no rows. Only `doc_id` and
    `text` are read.
    """
    lines = _lines(docs)
    digest = _digest("line")
    again = lines.select(*digest, "place").groupBy("x", "y").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    near = near_lines(lines).withColumn("near", F.lit(True))
    verdicts = staged(again.select("x", "y", "first").join(near, ["x", "y"], "full")
                      .select(F.col("x").alias("of_x"), F.col("y").alias("of_y"), "first", "near"), "line-verdicts")
    dropped = (lines.select(*digest, "place").join(verdicts, (F.col("x") == F.col("of_x")) & (F.col("y") == F.col("of_y")))
               .filter(F.col("near").isNotNull() | (F.col("place") > F.col("first")))
               .groupBy(F.col("place.document").alias("of")).agg(F.sort_array(F.collect_set("place.at")).alias("dropped")))
    filled = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    rows = docs.select("doc_id", _document().alias("document"), F.when(F.col("text").isNull(), 0).otherwise(filled).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return (rows.join(dropped, F.col("document") == F.col("of"), "left")
            .select("doc_id", "n_lines", F.coalesce(F.size(F.coalesce("dropped", none)), F.lit(0)).cast("long").alias("n_dropped"),
                    F.coalesce("dropped", none).alias("dropped"), "document"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the repeated lines taken out of `text`; all rows and other columns stay."""
    found = repeated_lines(docs).filter("n_dropped > 0").select(F.col("document").alias("of"), F.col("dropped").alias("out")).dropDuplicates(["of"])
    rows = docs.select(F.struct("*").alias("row"), _document().alias("document")).join(found, F.col("document") == F.col("of"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("out", at)), "\n")
    return rows.select(F.col("row").withField("text", F.when(F.col("out").isNull(), F.col("row.text")).otherwise(kept)).alias("row")).select("row.*")

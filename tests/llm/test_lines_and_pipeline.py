"""Line dedup against a comparison of all lines, and the pipeline stage by stage, on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hirescope.llm import line_dedup
from hirescope.llm.words import word_hashes


def distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def test_lines_against_all_pairs(spark):
    r = random.Random(8)
    base = ["".join(r.choices("abc dé", k=r.randint(24, 60))).strip() + "x" * 4 for _ in range(40)]
    rows = []
    for doc_id in range(60):
        lines = []
        for line in r.sample(base, 5):
            at, kind = r.randrange(len(line)), r.random()
            lines.append(line[:at] + r.choice("qz") + line[at + (kind < 0.3) :] if kind < 0.5 else line[:at] + line[at + 1 :] if kind < 0.6 else f" {line} ")
        rows.append((doc_id, "\n".join([*lines, "short", ""]), 1))
    rows += [(100, None, 1), (101, "", 1), (None, base[0], 1), (102, "y" * 200_000, 1)]
    # More lines of one template than they have characters.
    rows += [(200 + i, f"the meter in the hall shows {''.join(r.choices('12', k=r.randint(5, 7)))} units at noon today", 1) for i in range(150)]
    # Each line of a chain is one letter away from the one before, so every second one has its like among those that stay.
    chain = ["the office is closed on bank holidays"[:30] + "a" * i + "b" * (5 - i) for i in range(6)]
    rows += [(400 + i, f"{line}\n}}\n", 1) for i, line in enumerate(chain)]
    first, expected = {}, {}
    for doc_id, text, _ in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        for at, line in enumerate((text or "").split("\n")):
            if any(c.isalnum() for c in line):
                first.setdefault(line.strip(), (doc_id is None, doc_id or 0, at))
    long = [line for line in first if len(line) >= line_dedup.MIN_CHARS]
    staying = []
    for line in sorted(long, key=first.get):
        if not any(distance_at_most_one(line, other) for other in staying):
            staying.append(line)
    near = set(long) - set(staying)
    assert [line in near for line in chain] == [False, True] * 3
    for doc_id, text, _ in rows:
        lines = [line.strip() for line in (text or "").split("\n")]
        expected[doc_id] = [at for at, line in enumerate(lines) if line in near or line in first and first[line] < (doc_id is None, doc_id or 0, at)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    assert 5 not in expected[0] and all(5 in expected[i] for i in range(1, 60))  # the line "short" stays once
    assert near and {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs).collect()} == expected
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    for doc_id, text, _ in rows:
        assert cleaned[doc_id] == (None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in expected[doc_id]))
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_every_stage_takes_effect(spark):
    r = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    texts = [" ".join(r.choices(words, k=60)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0].replace(" ", "\n"), "en", "s0", 1), (101, texts[1] + " more", "en", "s1", 1), (102, "12 34", "en", "s2", 1),
             (103, None, None, None, None), (None, "no id here but words", None, None, None),
             (104, " ".join(r.choices(words, k=50_000)), "en", "s2", 1)]
    # Other columns may have any name, also one that a stage uses itself.
    clashing = ["language", "leaving", "row", "component_id", "keep_id", "size", "hash"]
    docs = spark.createDataFrame([(*row, *range(len(clashing))) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in clashing))
    ids, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "test")
        assert docs.columns == columns
        ids.append({row.doc_id for row in docs.collect()})
    assert ids[0] == {*range(40), 100, 101, 104, None}
    assert ids[1] == ids[0] - {100} and ids[2] == ids[1] - {101} and ids[3] <= ids[2]
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len({(row.doc_id, row.sequence_id, row.offset) for row in packed}) == len(packed) >= docs.count() > 30
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], docs.schema), "").count() == 0


def test_unlabelled_texts_stay(spark):
    rows = [(1, "the cat sat"), (2, "жук"), (3, "12 !?"), (4, ""), (5, None), (None, "a")]
    docs = spark.createDataFrame([(i, text, None, "s", 1) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    docs = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"),
                                            F.lit(None).cast("string").alias("lang"))
    corpus_pipeline.identify_language(spark, docs.limit(1), "")
    found = [row.bytes for row in docs.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < corpus_pipeline.BATCH_BYTES + 200_000


def test_hashing_words_takes_little_memory():
    data = np.frombuffer(b"word " * 400_000, np.uint8)
    offsets = np.array([0, len(data)])
    word_hashes(data, offsets)  # the powers are kept from call to call
    tracemalloc.start()
    try:
        word_hashes(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 18 * len(data)
    finally:
        tracemalloc.stop()

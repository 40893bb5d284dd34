"""Language identification and document scores, held out or against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirescope.llm import language_id, language_model
from hirescope.llm.words import shingle_sets, text_slices
from hirescope.session import table

SCHEMA = "doc_id long, text string, lang string, language string, n_words string"


def test_language_of_held_out_texts(spark, data_root):
    docs = table(spark, os.path.join(data_root, "sf0.01"), "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.fit(docs.filter(part != 1), per_language=60)
    held = language_id.identify(docs.filter((part == 1) & (F.length("text") > 40)), model).select("lang", "language").collect()
    assert np.mean([r.lang == r.language.lang for r in held]) > 0.97
    assert all(0 <= r.language.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat sat", "en", "x", ""), (2, "der Hund lief", "de", "x", ""), (3, "12 !?", "en", "x", ""), (4, None, "de", None, None),
            (5, "the dog", None, "x", ""), (5, "the dog", None, "x", ""), (None, "", None, None, None), (7, "der " * 50_000, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.language for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, None, 5, 7)] == ["en", "de", "und", "und", "und", "en", "de"]
    untaught = language_id.fit(docs.limit(0))
    assert {r.language.lang for r in language_id.identify(docs, untaught).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), untaught).count() == 0


def test_gradient_of_the_language_model():
    random = np.random.default_rng(1)
    around, classes = random.integers(0, 256, (20, 4)), random.integers(1, 256, 20)
    flat = language_model.start_parameters().astype(np.float64)
    step = language_model.gradient(flat, around, classes)
    for at in [*random.integers(0, len(flat), 20), around[0, 0] * language_model.EMBEDDING]:
        up, down = flat.copy(), flat.copy()
        up[at] += 1e-5
        down[at] -= 1e-5
        slope = (language_model.log_probabilities(down, around, classes) - language_model.log_probabilities(up, around, classes)).mean() / 2e-5
        assert slope == pytest.approx(step[at], abs=1e-6)


def test_ordered_texts_score_above_shuffled_ones(spark):
    random.seed(4)
    line = "the quick brown fox jumps over the lazy dog and runs far away".split()
    rows = [(i, " ".join(line * 20), "en", "", "") for i in range(300)]
    rows += [(1000 + i, " ".join(random.sample(line * 20, 13 * 20)), "en", "", "") for i in range(10)]
    rows += [(None, None, None, None, None), (5000, " \n", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in language_model.score(docs).collect()}
    assert len(got) == len(rows) and got[None].n_words == 0 and got[5000].mean_log_likelihood is None
    assert got[0].mean_log_likelihood > max(got[1000 + i].mean_log_likelihood for i in range(10)) + 0.5
    assert language_model.score(docs.limit(0)).count() == 0


def test_every_word_counts_by_its_own_frequency(spark):
    random.seed(5)
    filler = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "nrstlm"]  # 150 words, more than have a class of their own
    rows = [(i, " ".join(random.choices(filler, k=400)), "", "", "") for i in range(20)]
    rows += [(100 + i, f"ban {word} ban", "", "", "") for i, word in enumerate(["walking"] * 4 + ["talking", "WALKING"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    looked_up = {r.doc_id: r.log_likelihood for r in language_model.score(docs).collect()}
    assert looked_up[100] - looked_up[104] == pytest.approx(np.log(5)) and looked_up[105] == pytest.approx(looked_up[100])
    joined = {r.doc_id: r.log_likelihood for r in language_model.score(docs, common=1.0).collect()}
    assert joined == pytest.approx(looked_up)
    other = spark.createDataFrame([(1, "ban talking ban", "", "", ""), (2, "ban stalking ban", "", "", "")], SCHEMA)
    known, unseen = (r.log_likelihood for r in language_model.score(other, docs).orderBy("doc_id").collect())
    assert known == pytest.approx(looked_up[104]) and unseen == pytest.approx(known)


def test_words_at_all_positions_are_learned(spark):
    cycle = "one two three four five six seven eight"
    docs = spark.createDataFrame([(i, " ".join([cycle] * 100), "", "", "") for i in range(200)], SCHEMA)
    assert language_model.score(docs).first().mean_log_likelihood > -1


def test_shingle_sets_against_python_sets():
    random.seed(6)
    texts = [" ".join(random.choices(["a", "B", "b", "é", "x\ty"], k=random.randint(0, 30))) for _ in range(200)] + [None, "", "one", "\n"]
    sizes = []
    for text in texts:
        words = (text or "").lower().split()
        sizes.append(len({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}) if words else 0)
    got = [n for _, _, offsets in shingle_sets(pa.array(texts), 5) for n in np.diff(offsets)]
    assert got == sizes
    assert list(text_slices(pa.array([], pa.string()))) == []

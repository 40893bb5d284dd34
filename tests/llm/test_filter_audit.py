"""The filter audit against a plain count over every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from hirescope.llm import filter_audit

COLUMNS = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "doc_id long, text string, lang string, part string, good string, total long"


def failing(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {name for name, failed in tests.items() if failed}


def counted(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = {d for d, q, _ in labels if q == 1 and d is not None}, {d for d, _, t in labels if t == 1 and d is not None}
    parts = {}
    for doc_id, text, lang, *_ in docs:
        fails = failing(text or "", doc_id is not None and doc_id > first[text or ""])
        parts.setdefault(lang or "", []).append((fails, doc_id in good, doc_id in toxic))
    rows = []
    for part, found in parts.items():
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order):
                gone = [f for f in left if name in f[0]]
                left = [f for f in left if name not in f[0]]
                rows.append([part, "".join(order), step + 1, len(left), len(gone), sum(name in f[0] for f in found) - len(gone),
                             sum(f[0] == {name} for f in found), sum(f[1] for f in gone), sum(f[2] for f in gone), name])
        for name in "ABCDE":
            total = sum(r[4] for r in rows if r[0] == part and r[9] == name)
            rows = [r[:9] + [total] if r[0] == part and r[9] == name else r for r in rows]
    return [tuple(r) for r in rows]


def check(spark, docs, labels):
    got = filter_audit.audit(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = [tuple(r) for r in got.select(*COLUMNS).collect()]
    assert sorted(rows) == sorted(counted(docs, labels))


def test_audit_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE", 50)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["LOUD", "Été", "a|b", "　wide　"]
    texts = [" ".join(rng.choices(words[: rng.choice([3, 60, 404])], k=rng.choice([0, 5, 199, 200, 260]))) for _ in range(120)]
    texts += [None, "", " \n\t", "é" * 97 + "ABC", "é" * 96 + "ABCD", "x " * 60_000]
    docs = [(i * 3, rng.choice(texts), rng.choice(["en", "de", "", None]), "x", "y", i) for i in range(300)]
    docs += [docs[0], docs[0], (None, texts[0], "en", None, None, None), (None, None, None, None, None, None)]
    labels = [(i * 3, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(0, 1, 0), (None, 1, 1)]
    check(spark, docs, labels)


def test_audit_lists_every_order_where_nothing_fails(spark):
    clean = " ".join(f"word{i}" for i in range(220))
    check(spark, [(1, clean, "en", None, None, None)], [])
    check(spark, [], [])


def test_sorted_lists():
    rng = np.random.default_rng(0)
    for sizes in [(0, 0), (0, 5), (5, 0), (3, 900), (900, 3), (500, 500)]:
        a, b = (np.unique(rng.integers(0, 1000, n)) for n in sizes)
        assert (filter_audit.union(a, b) == np.union1d(a, b)).all()
        assert (filter_audit.without(a, b) == np.setdiff1d(a, b)).all()

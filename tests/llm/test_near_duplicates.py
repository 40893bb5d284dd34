"""The Jaccard join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from hirescope.llm import near_duplicates


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def expected_components(rows, width=5):
    sets = [shingles(text, width) for _, text, _ in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                label[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    return {doc_id: (len(sets[i]), min(ids[root(i)])) for i, (doc_id, _, _) in enumerate(rows)}


def made_rows():
    r = random.Random(9)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    passage, rows = [word() for _ in range(60)], []
    for size in (1, 3, 5, 8, 9, 12, 20, 40, 90, 300):
        for _ in range(6):
            base = [word() for _ in range(size)]
            rows.append(" ".join(base))
            for changes in (0, 1, 1, 2, size // 40 + 1, size // 25 + 1):  # near the threshold on both sides
                near = list(base)
                for _ in range(changes):
                    near[r.randrange(len(near))] = word()
                rows.append("\n ".join(near).upper())
            rows.append(" ".join(base + [word() for _ in range(size // 5)]))
    for _ in range(70):  # many variants of one text, and texts that share most of their words without a link
        rows.append(" ".join([*passage, *passage[::-1], word()]))
        rows.append(" ".join([*passage, *(word() for _ in range(r.randint(8, 30)))]))
    rows += [None, "", " \n", "x", "X", "long " * 30_000]
    return [(i * 3, text, "clash") for i, text in enumerate(rows)]


def test_components_against_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == expected_components(rows)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (7, "a b c d e f", 1), (7, "a b c d e f", 1), (None, None, 1)], "doc_id long, text string, a int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0

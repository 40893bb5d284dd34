"""Sketches against the sets they stand for, and near duplicates against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from hirescope.llm import linking, sketch_duplicates
from hirescope.llm.sketch_duplicates import REGISTERS, likely, sketch
from test_near_duplicates import expected_components, made_rows


def sets_of(*sizes_and_starts):
    numbers = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    parts = [numbers[start : start + size] for start, size in sizes_and_starts]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def test_sketches_merge_and_agree_as_often_as_sets_are_similar():
    registers = sketch(*sets_of((0, 900), (100, 900), (0, 1000), (5000, 0)))
    assert (np.maximum(registers[0], registers[1]) == registers[2]).all() and not registers[3].any()
    assert abs((registers[0] == registers[1]).mean() - 0.8) < 4 * np.sqrt(0.16 / REGISTERS)


def test_likelihood_keeps_similar_sets_and_rules_out_others():
    starts = range(0, 10_000, 100)
    same = [sketch(*sets_of(*[(s + move, 900) for s in starts])) for move in (0, 100, 500)]
    sizes = np.full(len(starts), 900)
    assert likely(same[0], same[1], sizes, sizes).all()
    assert likely(same[0], same[2], sizes, sizes).mean() < 0.05  # similarity 0.29
    assert not likely(same[0], same[0], sizes, sizes * 2).any()


@pytest.mark.parametrize("long_list", [40, 3])
def test_components_against_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(linking, "LONG_LIST", long_list)
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sketch_duplicates.sketch_duplicates(docs).collect()}
    assert got == expected_components(made_rows(), width=2)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (7, "a b c", 1), (7, "a b c", 1), (None, None, 1)], "doc_id long, text string, a int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in sketch_duplicates.sketch_duplicates(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert sketch_duplicates.sketch_duplicates(docs.limit(0)).count() == 0


def test_a_crowd_of_variants_is_linked_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 20)
    rng = np.random.default_rng(4)
    template, sets = rng.integers(0, 2**63, 60), []
    for size in (0, 2, 5, 6, 7, 8, 12, 30) * 20:  # changes on both sides of the threshold
        changed = template.copy()
        changed[rng.choice(60, size, replace=False)] = rng.integers(0, 2**63, size)
        sets.append(set(changed.tolist()))
    rows = [(i.to_bytes(16, "big"), np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)]
    links = linking.link_crowd(spark.createDataFrame(rows, "set_id binary, shingles binary")).collect()
    groups = {}
    for pairs in ([(int.from_bytes(r.a, "big"), int.from_bytes(r.b, "big")) for r in links],
                  [(i, j) for i in range(len(sets)) for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]):
        label = list(range(len(sets)))
        for _ in range(len(sets)):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        groups.setdefault(tuple(label), 0)
    assert len(groups) == 1

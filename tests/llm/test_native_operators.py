"""Content dedup, mixing and quality rules against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from hirescope.llm import exact_dedup, mixing, quality

SCHEMA = "doc_id long, text string, source string, keep_id string, size string, row string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def odd_rows(n=300):
    random.seed(5)
    words = "of the and thion ére öst #x | a1 zz".split()
    texts = [" ".join(random.choices(words, k=random.randint(1, 40))) for _ in range(n // 3)]
    rows = [(i, random.choice(texts).replace(" ", random.choice([" ", "  ", "\n", "\t "])), random.choice(["a", "b", "b", "b", None]))
            for i in range(n)]
    rows += [(900 + i, "hot copy text", "b") for i in range(200)] + [(900, "hot copy text", "b"), (None, "hot copy text", "b")]
    return rows + [(1001, None, "a"), (1002, "", None), (1003, " \n", "c"), (None, None, None), (1004, "word " * 50_000, "d")]


def test_copies_against_a_dictionary(spark):
    rows = odd_rows()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = Counter()
    for norm, members in groups.items():
        for doc in members:
            expected[doc[3], min(members)[3], len(members), hashlib.sha256(norm.encode()).hexdigest()] += 1
    got = exact_dedup.copy_groups(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    kept = exact_dedup.drop_copies(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "keep_id", "size", "row"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in got if r.kept)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert mixing.mix(empty).count() == mixing.play(empty).count() == 0
    assert quality.judge(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1000, 2), ("c", 2000, 3), (None, 0, 1)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got[None] == 0 and got["a"] == 30
    assert abs(got["b"] - 2980 * 2 / 5) < 1e-6 and abs(got["c"] - 2980 * 3 / 5) < 1e-6


def test_mix_is_near_its_targets_and_repeatable(spark):
    random.seed(2)
    rows = [(i, "w " * random.randint(1, 60), random.choice("aabbbbbbbc")) for i in range(3000)] + odd_rows(30)[-5:-1]
    first = mixing.mix(table(spark, rows)).collect()
    again = mixing.mix(table(spark, rows[::-1]).repartition(7)).collect()
    assert Counter(first) == Counter(again) and len(first) == len(rows)
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in [k * r.size for k in range(4)]
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items() if t)
    played = Counter(r.doc_id for r in mixing.play(table(spark, rows)).collect())
    assert played == Counter({r.doc_id: r.copies for r in first if r.copies})


def python_statistics(text):
    words, lines, marked, seen = WORD.findall(text or ""), set(), set(), defaultdict(list)
    dup = 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in lines
            lines.add(line)
    for i in range(len(words) - 4):
        seen[tuple(words[i : i + 5])].append(i)
    for places in seen.values():
        if len(places) > 1:
            marked.update(i + k for i in places for k in range(5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(marked)


def test_word_statistics(spark):
    rows = [(i, t, s) for i, (_, t, s) in enumerate(odd_rows())]
    got = {r.doc_id: r for r in quality.judge(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        r, expected = got[doc_id], python_statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_hosts_of_failing_documents_are_condemned(spark):
    good = "each of these ten words stands in this text once only today"
    rows = [(i, good if i % 10 else "short", f"host{i % 7}") for i in range(700)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad") for i in range(100)] + [(2000, "short", "new"), (2001, good, "new"), (2002, good, None)]
    got = {r.doc_id: r for r in quality.judge(table(spark, rows)).collect()}
    assert not got[1000].kept and not got[1000].base_failed
    assert got[2001].kept and got[2002].kept and got[1].kept

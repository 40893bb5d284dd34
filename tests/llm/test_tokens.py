"""Token files and packing: exact round trips against the tokenizer itself, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirescope.llm import packing, token_files, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
TEXTS = ["It's  a\n\n test, isn't it?\t#1  x", "déjà́ vu 日本語 \n ", None, "", " ", "\n\n\n", "a\x1cb\x85c", "<|endoftext|> x", "a  <|endoftext|>b <|startoftext|>",
         "don 't  stop", "e ́ x", "word " * 30_000, "a", "A b C d"]


@lru_cache
def load(path):
    return Tokenizer.from_file(path)


def ids(path, text):
    return load(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    random.seed(1)
    made = ["".join(random.choices(["a", "The", " ", "  ", "\n", "'s", "é", "́", "9", "!", "\t", "—", "x"], k=60)) for _ in range(400)]
    monkeypatch.setattr(tokens, "REMEMBERED", 300)
    for text, got in zip(TEXTS + made, encoder.encode_column(pa.array(TEXTS + made))):
        assert got.tolist() == ids(path, text), repr(text)[:100]


def test_spaced_words_are_the_whole_text():
    for text in ["a b\nc", " a b ", "a  b\n\nc", "a\0b c", "\na", " "]:
        pieces = tokens._spaced_words(text)
        assert "".join(pieces) == text
        assert all(len(piece.split()) <= 1 for piece in pieces)


def test_an_encoder_with_less_memory_remembers_less(monkeypatch):
    with open(WORDS, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read(), memory=0.1)
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    for text in ("made up " + " ".join(f"{a}{b}x" for b in "abcdef") for a in "abcdefghijklmnopqrstuvwxyz"):
        assert encoder.encode_all([text])[0].tolist() == ids(WORDS, text)
    assert 0 < len(encoder.known) <= 50


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_a_word_is_encoded_once_whatever_signs_follow(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    encoded, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    signs = [",", ".", "!", "###", "...", "\"", "',", ".'", "|>", "-", "_"]
    text = " ".join(["début", *(f"début{s}" for s in signs), *(f"début{s}s" for s in signs)])
    assert encoder.encode_all([text])[0].tolist() == ids(path, text)
    assert not {"début,", " début,", "début###", " début###"} & set(encoded)


def documents(spark, texts):
    rows = [((i * 7) % len(texts), t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "again", 1), (3, "again", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int"), rows


def test_token_files_round_trip(spark, tmp_path):
    docs, rows = documents(spark, TEXTS)
    folder = tmp_path.as_uri()
    shards = token_files.write_tokens(docs, BYTES, folder)
    got = sorted(token_files.read_documents(shards, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, expected = 0, defaultdict(list)
    for doc_id, text, _ in rows:
        expected[doc_id].append(zlib.crc32(np.array(ids(BYTES, text) + [0], "<u4")))
    for r in got:
        assert r.start == start
        start += r.n_tokens
        expected[r.doc_id].remove(r.ids_crc32)
    assert not any(expected.values())
    assert token_files.read_documents(token_files.write_tokens(docs.limit(0), BYTES, folder), folder).count() == 0


def test_packed_pieces_are_whole_and_gapless(spark):
    random.seed(3)
    docs, rows = documents(spark, TEXTS + ["few words " * random.randint(1, 900) for _ in range(300)])
    got = packing.pack(docs, WORDS).collect()
    total, sequences = 0, defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert total == sum(len(ids(WORDS, t)) + 1 for _, t, _ in rows)
    assert len(sequences) <= total / 4096 * 1.02 + 1
    assert packing.pack(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(0).integers(1, 900, 3000)
    capacity = packing.Capacity(1000, 5, 500_000, (1.0, 0.5, 0.5), rule)
    with pytest.raises(ValueError):
        packing.best_fit(lengths, capacity)
    lengths = np.minimum(lengths, 700)
    sequence, _ = packing.best_fit(lengths, capacity)
    assert np.bincount(sequence, lengths).max() <= 1000 and np.bincount(sequence).max() <= 5
    assert np.bincount(sequence, lengths**2).max() <= 500_000

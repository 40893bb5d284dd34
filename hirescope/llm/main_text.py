"""Main text of web pages by a recurrent block labeller.

A page is cut into its text blocks. A bidirectional LSTM reads the whole sequence of blocks, each as the sum of
the vectors of its tag path and the mean vector of its hashed words, and labels every block as main text or not.

The labeller is trained on a bounded sample of the pages themselves. Their landmarks (`nav`, `article`, telling
class names) label the blocks, and made-up menus, notices, comment lists and the like, filled with the pages'
own sentences, are put in at random places so that it meets all kinds of surroundings.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import text_slices, word_hashes
from hirescope.session import share_package

# Elements without an end tag, elements that flow inside a line, and elements whose content is never shown.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
HIDDEN = set("head iframe noscript object script style svg template title".split())
# A new one of these ends an open one.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
# Landmarks of what surrounds an article: elements, and words in class, id and role.
AROUND_TAGS = "nav header footer aside form button select textarea dialog menu".split()
AROUND_NAMES = ("ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup "
                "modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended share sharing social comment "
                "comments disqus respond reply replies discussion newsletter subscribe subscription signup login search header masthead footer "
                "copyright legal pagination pager toolbar complementary contentinfo").split()
MAIN_NAMES = "content article post entry body story text main page container wrapper".split()

PATH_VECTORS, WORD_VECTORS, WIDTH, HIDDEN_WIDTH = 2048, 512, 16, 12
# Pages are labelled together in groups of this many.
GROUP = 64


class _Blocks(HTMLParser):
    """Collects (path, text) of every text block; the path is the names on the open elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden, self.parts, self.blocks = 0, [], []

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(name for _, names in self.open for name in names), text))
        self.parts = []

    def _pop(self, at: int):
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "body":  # also ends a head that was left open
            self._pop(0)
        if tag in VOID or tag in ("html", "body"):
            return
        if tag not in INLINE:  # an open paragraph or row ends, with the inline elements left open in it
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in CLOSES.get(tag, {"p"}):
                    self._pop(at)
                elif self.open[at][0] not in INLINE:
                    break
        within = any(t in ("article", "main") for t, _ in self.open)
        names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))).lower())
        self.open.append((tag, (("in-" if within else "") + tag, *("." + name for name in names))))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in self.open[at:])):
            self._pop(at)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Path and text of a page's blocks in page order; no blocks for null."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def landmark_label(path: tuple[str, ...]) -> int:
    """1 unless something on the path names what surrounds an article. An article's own header belongs to it."""
    around = {*AROUND_TAGS, *("in-" + t for t in AROUND_TAGS if t != "header"), *("." + n for n in AROUND_NAMES)}
    return int(not around.intersection(path))


def _slot(name: str) -> int:
    return int.from_bytes(name.encode()[-6:], "little") * 2654435761 % 2**32 % PATH_VECTORS


@dataclass
class Labeller:
    """Vectors and weights; `w` has one (input + hidden, 4 gates) matrix for each direction."""

    paths: np.ndarray
    words: np.ndarray
    w: list[np.ndarray]
    out: np.ndarray

    @staticmethod
    def start() -> "Labeller":
        r = np.random.default_rng(0)
        gates = [r.normal(0, 0.25, (WIDTH + HIDDEN_WIDTH + 1, 4 * HIDDEN_WIDTH)) for _ in range(2)]
        return Labeller(r.normal(0, 0.3, (PATH_VECTORS, WIDTH)), r.normal(0, 0.05, (WORD_VECTORS, WIDTH)), gates, r.normal(0, 0.3, 2 * HIDDEN_WIDTH + WIDTH + 1))

    def arrays(self) -> list[np.ndarray]:
        return [self.paths, self.words, *self.w, self.out]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Batch:
    """Pages padded to one length: which block has which path slots and word slots."""

    shape: tuple[int, int]
    path_at: np.ndarray
    path_slot: np.ndarray
    word_at: np.ndarray
    word_slot: np.ndarray
    word_share: np.ndarray
    mask: np.ndarray


def batch_of(pages: list[list[tuple[tuple[str, ...], str]]]) -> Batch:
    """Cells are numbered block by block over all pages: block * pages + page."""
    shape = (max(map(len, pages)), len(pages))
    cells = [i * shape[1] + k for k, page in enumerate(pages) for i in range(len(page))]
    slots = {path: [_slot(name) for name in path] for page in pages for path, _ in page}
    path_slots = [slots[path] for page in pages for path, _ in page]
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_slices(pa.array([text for page in pages for _, text in page], pa.string())):
        words, rows = word_hashes(data, offsets)
        hashes.append(words)
        counts.append(np.diff(rows))
    counts = np.concatenate(counts)
    mask = np.zeros(shape[0] * shape[1], bool)
    mask[cells] = True
    return Batch(shape, np.repeat(cells, [len(s) for s in path_slots]), np.array([x for s in path_slots for x in s], int), np.repeat(cells, counts),
                 (np.concatenate(hashes) % np.uint64(WORD_VECTORS)).astype(int), np.repeat(1 / np.maximum(counts, 1), counts), mask.reshape(shape))


def _inputs(model: Labeller, b: Batch) -> np.ndarray:
    cells = b.shape[0] * b.shape[1]
    x = np.stack([np.bincount(b.path_at, model.paths[b.path_slot, k], cells) + np.bincount(b.word_at, model.words[b.word_slot, k] * b.word_share, cells)
                  for k in range(WIDTH)], 1)
    return x.reshape(*b.shape, WIDTH)


def _run(w: np.ndarray, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction. Padding keeps the state, so it does not reach the blocks."""
    h, c, n = np.zeros((x.shape[1], HIDDEN_WIDTH)), np.zeros((x.shape[1], HIDDEN_WIDTH)), HIDDEN_WIDTH
    out, steps = np.zeros((*x.shape[:2], n)), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h, np.ones((len(h), 1))], 1)
        z = joined @ w
        gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
        i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        m = mask[t][:, None]
        cell = np.where(m, f * c + i * new, c)
        steps.append((joined, i, f, o, new, c, cell, m))
        c, h = cell, np.where(m, o * np.tanh(cell), h)
        out[t] = h
    return out, steps


def _back(w: np.ndarray, steps: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and the inputs."""
    dw, dx = np.zeros_like(w), np.zeros((*d_out.shape[:2], WIDTH))
    dh = dc = np.zeros(d_out.shape[1:])
    for t in range(len(steps) - 1, -1, -1):
        joined, i, f, o, new, before, cell, m = steps[t]
        dh = dh + d_out[t]
        tanh = np.tanh(cell)
        d_cell = dc + dh * o * (1 - tanh**2)
        dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), dh * tanh * o * (1 - o), d_cell * i * (1 - new**2)], 1) * m
        back = dz @ w.T
        dw += joined.T @ dz
        dx[t] = back[:, :WIDTH]
        dh, dc = np.where(m, back[:, WIDTH:-1], dh), np.where(m, d_cell * f, dc)
    return dw, dx


def _states(model: Labeller, b: Batch):
    x = _inputs(model, b)
    ahead, ahead_steps = _run(model.w[0], x, b.mask)
    behind, behind_steps = _run(model.w[1], x[::-1], b.mask[::-1])
    joined = np.concatenate([ahead, behind[::-1], x, np.ones((*b.shape, 1))], 2)
    return joined, ahead_steps, behind_steps


def chances(model: Labeller, b: Batch) -> np.ndarray:
    """The chance of each block to be main text, as (block, page)."""
    return _sigmoid(_states(model, b)[0] @ model.out)


def gradients(model: Labeller, b: Batch, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy, in the order of `Labeller.arrays`."""
    joined, ahead, behind = _states(model, b)
    error = (_sigmoid(joined @ model.out) - labels) * b.mask / b.mask.sum()
    d, n = error[..., None] * model.out, HIDDEN_WIDTH
    dw0, dx0 = _back(model.w[0], ahead, d[..., :n])
    dw1, dx1 = _back(model.w[1], behind, d[::-1, :, n : 2 * n])
    dx = (dx0 + dx1[::-1] + d[..., 2 * n : -1]).reshape(-1, WIDTH)
    paths, words = np.zeros_like(model.paths), np.zeros_like(model.words)
    np.add.at(paths, b.path_slot, dx[b.path_at])
    np.add.at(words, b.word_slot, dx[b.word_at] * b.word_share[:, None])
    return [paths, words, dw0, dw1, np.einsum("tb,tbk->k", error, joined)]


def _with_surroundings(blocks: list, sentences: list[str], r: random.Random) -> tuple[list, list[int]]:
    """A page for training: its blocks, at times in other containers, and made-up surroundings between them."""
    labels = [landmark_label(path) for path, _ in blocks]
    if r.random() < 0.7:  # the article in a container of another kind, or in none
        named = ("div", "." + r.choice(MAIN_NAMES))
        shell = r.choice([("main", "in-article"), ("main",), ("article", "in-section"), named, (*named, "section"), ("div",), ("table", "tr", "td"), ()])
        inside = lambda path: tuple(n if shell[:1] in (("main",), ("article",)) else n.removeprefix("in-") for n in path if n not in ("article", "main", "in-article"))
        blocks = [(shell + inside(path), text) if label else (path, text) for (path, text), label in zip(blocks, labels)]
    for _ in range(r.randint(2, 6)):
        at = r.randint(0, len(blocks))
        near = blocks[min(at, len(blocks) - 1)][0][:-1] if blocks and r.random() < 0.6 else ()
        within = "in-" if {"article", "main"}.intersection(near) else ""
        around = r.choice([t for t in AROUND_TAGS if not within or t != "header"]) if r.random() < 0.3 else None
        path = near + ((within + around,) if around else (within + r.choice(["div", "section", "ul", "p"]), "." + r.choice(AROUND_NAMES)))
        new = [(path + (within + r.choice(["p", "li", "div", "h3", "span"]),) * r.randint(0, 1), r.choice(sentences)) for _ in range(r.randint(1, 6))]
        blocks, labels = blocks[:at] + new + blocks[at:], labels[:at] + [0] * len(new) + labels[at:]
    return blocks, labels


def fit(pages: DataFrame, sample: int = 300, epochs: int = 10) -> Labeller:
    """Trains a labeller on `sample` different pages chosen by a hash of their html. That bounds the fit alone."""
    hashed = pages.filter("html is not null").select(F.xxhash64("html").alias("hash"), "html")
    # The hashes alone find the limit, so no task sends pages that are not chosen.
    limit = max((row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(sample).collect()), default=0)
    chosen = hashed.filter(F.col("hash") <= limit).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    r, model = random.Random(0), Labeller.start()
    known = [blocks for blocks in (text_blocks(row.html) for row in chosen) if blocks]
    sentences = [text for blocks in known for _, text in blocks]
    moments = [[np.zeros_like(a), np.zeros_like(a)] for a in model.arrays()]
    turn = 0
    for _ in range(epochs if known else 0):
        made = sorted((_with_surroundings(blocks, sentences, r) for blocks in r.sample(known, len(known))), key=lambda page: len(page[0]))
        groups = [made[at : at + 16] for at in range(0, len(made), 16)]
        for group in r.sample(groups, len(groups)):
            b, turn = batch_of([blocks for blocks, _ in group]), turn + 1
            labels = np.zeros(b.shape)
            for k, (_, own) in enumerate(group):
                labels[: len(own), k] = own
            for array, (m, v), g in zip(model.arrays(), moments, gradients(model, b, labels)):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                array -= 0.02 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    return model


def main_texts(model: Labeller, htmls: list[str | None]) -> list[str]:
    """The main text of each page: its main blocks in page order, joined by one space."""
    pages = [text_blocks(html) for html in htmls]
    out, order = [""] * len(pages), sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    for at in range(0, len(order), GROUP):
        group = order[at : at + GROUP]
        main = chances(model, batch_of([pages[i] for i in group])) > 0.5
        for k, i in enumerate(group):
            out[i] = " ".join(text for (_, text), keep in zip(pages[i], main[:, k]) if keep)
    return out


def extract(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """One row per row of `pages`: page_id, url, text, n_chars (code points).

    Null and empty pages, and pages without main text, have an empty text. Repeated rows stay. An empty table
    gives no rows. Only `page_id`, `url` and `html` are read. Without a `model` one is trained on the pages.
    """
    share_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or fit(pages))

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            parts = [main_texts(shared.value, [h if isinstance(h, str) else None for h in htmls[at : at + 8 * GROUP]]) for at in range(0, len(htmls), 8 * GROUP)]
            yield pd.Series([text for part in parts for text in part], dtype=object)

    return (pages.select("page_id", "url", texts("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

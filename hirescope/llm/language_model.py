"""Document scores by masked pseudo-likelihood.

A network reads the `SIDE` words on each side of a word and predicts the word between them; a document's score
is the sum of the log-probabilities of all its words. A word's probability is that of its class, which the
network predicts, times the word's share of its class in the whole corpus. The most frequent words have a class
each, all others share classes by their last two bytes.

Word counts stay in a table that grows with the corpus. Words that make up at least `COMMON` of it are looked
up where the documents are scored; all others, none of which can crowd a join, are joined with the table.

The network is trained where the documents are: every task starts from the common parameters, learns from its
own documents, and Spark averages the parameters by the number of words that each task has learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python, staged
from hirescope.llm.words import text_slices, word_bounds, word_hashes

SIDE = 2
CLASSES = 256
FREQUENT = 127
# At most a million words can have such a share.
COMMON = 1e-6
# Class 0 stands for the places before the first and after the last word.
EMBEDDING, HIDDEN = 12, 24
# Words are scored this many at a time.
BLOCK = 512
SHAPES = {"embedding": (CLASSES, EMBEDDING), "inner": (2 * SIDE * EMBEDDING, HIDDEN), "inner_bias": (HIDDEN,),
          "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,)}
ENDS = [int(end) for end in np.cumsum([np.prod(shape) for shape in SHAPES.values()])]


def start_parameters() -> np.ndarray:
    random = np.random.default_rng(0)
    return np.concatenate([np.zeros(shape[0]) if len(shape) == 1 else random.normal(0, shape[0] ** -0.5, shape).ravel()
                           for shape in SHAPES.values()]).astype(np.float32)


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the flat parameters by name."""
    return {name: flat[start:end].reshape(shape) for (name, shape), start, end in zip(SHAPES.items(), [0, *ENDS], ENDS)}


def _shared_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every word of a slice by its last two bytes, A-Z lower-cased as in the word's hash."""
    starts, ends, _ = word_bounds(data, offsets)
    last, before = (b + 32 * ((b >= 65) & (b <= 90)) for b in (data[at].astype(np.int64) for at in (ends - 1, np.maximum(ends - 2, starts))))
    return 1 + FREQUENT + (last * 31 + before) % (CLASSES - 1 - FREQUENT)


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in the sorted array `known`, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def word_classes(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and hash of every word of a slice, and per row the position of its first word. `frequent`: sorted hashes."""
    hashes, rows = word_hashes(data, offsets)
    at, found = _find(frequent, hashes)
    return np.where(found, 1 + at, _shared_classes(data, offsets)), hashes, rows


def contexts(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per word the classes of the words around it, 0 beyond the ends of its document."""
    counts = np.diff(rows)
    first, last = np.repeat(rows[:-1], counts), np.repeat(rows[1:], counts)
    at = np.arange(len(classes))[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])
    inside = (at >= first[:, None]) & (at < last[:, None])
    return np.where(inside, classes[np.clip(at, 0, max(len(classes) - 1, 0))], 0)


def _forward(p: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, hidden values and logits; the largest logit of each word is 0."""
    seen = p["embedding"].take(around, 0).reshape(len(around), -1)
    hidden = np.tanh(seen @ p["inner"] + p["inner_bias"])
    logits = hidden @ p["outer"]
    logits += p["outer_bias"]
    logits -= logits.max(1, keepdims=True)
    return seen, hidden, logits


def log_probabilities(flat: np.ndarray, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    p, out = _parts(flat), np.zeros(len(classes))
    for at in range(0, len(classes), BLOCK):
        block = slice(at, at + BLOCK)
        logits = _forward(p, around[block])[2]
        own = logits[np.arange(len(logits)), classes[block]]
        out[block] = own - np.log(np.exp(logits, out=logits).sum(1))
    return out


def gradient(flat: np.ndarray, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log-probability."""
    p, out = _parts(flat), np.zeros_like(flat)
    g = _parts(out)
    seen, hidden, error = _forward(p, around)
    # Each row of `error` is left unscaled: its share of the mean error is `scale` times the row.
    np.exp(error, out=error)
    sums = error.sum(1)
    error[np.arange(len(classes)), classes] -= sums
    scale = 1 / (sums[:, None] * len(classes))
    back = error @ p["outer"].T * (scale * (1 - hidden**2))
    g["outer"][:], g["outer_bias"][:] = (hidden * scale).T @ error, scale[:, 0] @ error
    g["inner"][:], g["inner_bias"][:] = seen.T @ back, back.sum(0)
    cells = around[:, :, None] * EMBEDDING + np.arange(EMBEDDING)
    g["embedding"][:] = np.bincount(cells.ravel(), (back @ p["inner"].T).ravel(), CLASSES * EMBEDDING).reshape(CLASSES, EMBEDDING)
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"]):
            words, first, counts = np.unique(word_hashes(data, offsets)[0], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "class": _shared_classes(data, offsets)[first], "n": counts})


def word_counts(docs: DataFrame) -> DataFrame:
    """One row per distinct word of all documents: word (its hash), class (by its last two bytes), n."""
    counts = in_python(docs.select("text"), _count_words, "word long, class long, n long")
    return staged(counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")


@dataclass
class Vocabulary:
    """`frequent` and `common` are sorted hashes; `weights` are the logarithms of the common words' counts.

    `totals` has the logarithm of each class's size. The words of a class that the corpus does not have count
    as one occurrence together, so a class is one larger than its words' counts.
    """

    frequent: np.ndarray
    common: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def vocabulary(counts: DataFrame, common: float = COMMON) -> Vocabulary:
    """The part of `counts` that every task holds: words with a class of their own or a share of at least `common`."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    sizes = np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[r["class"]] = r.n
    known = counts.filter(F.col("n") >= float(common * sizes.sum())).select("word", "n").toArrow()
    for r in top:
        sizes[r["class"]] -= r.n
    words = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    frequent = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    return Vocabulary(frequent, words[order], np.log(known["n"].to_numpy()[order]), np.log(sizes + 1))


def _learn(flat, frequent: np.ndarray, rounds: int, turn: int):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = flat.value.copy(), np.full(len(flat.value), 1e-6, np.float32), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                classes, _, rows = word_classes(data, offsets, frequent)
                around = contexts(classes, rows)[turn::rounds]
                classes = classes[turn::rounds]
                for at in range(0, len(classes), 512):
                    step = gradient(own, around[at : at + 512], classes[at : at + 512])
                    squares = 0.98 * squares + 0.02 * step**2
                    own -= 0.01 * step / np.sqrt(squares + 1e-8)
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_pydict({"parameter": np.arange(len(own)), "total": own.astype(np.float64) * seen, "seen": np.full(len(own), seen)})

    return learn


def train(docs: DataFrame, frequent: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Parameters after `rounds` passes over all documents, which share out the words: each word is learned from once."""
    flat = start_parameters()
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(flat)
        learned = in_python(docs.select("text"), _learn(shared, frequent, rounds, turn), "parameter long, total double, seen long")
        averages = learned.groupBy("parameter").agg((F.sum("total") / F.sum("seen")).alias("value")).collect()
        for r in averages:
            flat[r.parameter] = r.value
    return flat


def _sums(flat, shared):
    """Sums without the counts of the words that are not common; those words are listed in `rare`."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                classes, hashes, rows = word_classes(data, offsets, known.frequent)
                logs, alone = log_probabilities(flat.value, contexts(classes, rows), classes), classes <= FREQUENT
                at, common = _find(known.common, hashes)
                logs[~alone] -= known.totals[classes[~alone]]
                looked_up, rare = common & ~alone, ~common & ~alone
                logs[looked_up] += known.weights[at[looked_up]]
                ends = np.append(0, np.cumsum(rare))[rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, len(offsets) - 1), "n_words": np.diff(rows),
                    "log_likelihood": np.diff(np.append(0, np.cumsum(logs))[rows]),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))})

    return sums


def score(docs: DataFrame, corpus: DataFrame | None = None, common: float = COMMON) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, log_likelihood (the sum over its words), mean_log_likelihood.

    Words are learned and counted in `corpus`, by default `docs` itself. A text without words (null, empty, white
    space) has the sum 0 and a null mean. Repeated rows get equal scores. An empty table gives no rows. Only
    `doc_id` and `text` are read. `common` moves words between lookup and join and leaves the scores as they are.
    """
    corpus = docs if corpus is None else corpus
    counts = word_counts(corpus)
    known = vocabulary(counts, common)
    context = docs.sparkSession.sparkContext
    sums = _sums(context.broadcast(train(corpus, known.frequent)), context.broadcast(known))
    scored = in_python(docs.select("doc_id", "text"), sums, "doc_id long, n_words long, log_likelihood double, rare array<long>")
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "class-scores")
    # A word that the corpus does not have counts as one occurrence.
    rare = (scored.select("row", F.explode("rare").alias("rare")).join(counts, F.col("rare") == F.col("word"), "left")
            .groupBy(F.col("row").alias("of")).agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("weight")))
    total = F.col("log_likelihood") + F.coalesce("weight", F.lit(0.0))
    return (scored.join(rare, F.col("row") == F.col("of"), "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")))

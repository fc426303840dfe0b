"""Toxicity scores from a convolutional text classifier trained in numpy.

A word is the sum of the hashed embeddings of the whole word and of its first
letters.  Filters of several widths slide over the words, each keeps its
largest response in the text, and a logistic layer turns these into a score.
The whole text counts, however long it is.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import map_texts, read_parquet_table

WORDS = re.compile(r"\w+")
PREFIXES = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 16
MIN_TEXTS = 3
#: Most rows of either label that the classifier is trained on.
ROWS_PER_LABEL = 2400
#: Score steps in which labelled texts are counted to choose thresholds.
STEPS = 1000
#: A language with fewer toxic texts to calibrate on uses the threshold over all languages.
LEAST_TOXIC = 20
EPOCHS = 6
PAD = " "


def word_hashes(word: str) -> list[int]:
    """Hashes of the whole word and of its beginnings; a shorter word repeats its own."""
    return [zlib.crc32(word.encode("utf-8", "replace"))] + [
        zlib.crc32(b"%d " % n + word[:n].encode("utf-8", "replace")) for n in PREFIXES
    ]


class Batch:
    """Texts as numbers of distinct words, with room between them so that no filter spans two texts."""

    def __init__(self, texts: list[str]):
        numbers = defaultdict(count().__next__)
        numbers[PAD]
        gap = [PAD] * (max(WIDTHS) - 1)
        lengths, parts = [], []
        for text in texts:
            words = WORDS.findall(text.lower()) or [PAD]
            lengths.append(len(words) + len(gap))
            parts.append(np.fromiter(map(numbers.__getitem__, words + gap), np.int32, lengths[-1]))
        self.distinct = len(numbers)
        self.at = np.concatenate(parts) if parts else np.empty(0, np.int32)
        self.starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        self.hashes = np.array([[0] * (1 + len(PREFIXES)) if w == PAD else word_hashes(w) for w in numbers], np.int64)


class TextCnn:
    """The classifier; row 0 of the embedding table stands for every hash unseen in training."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hashes = hashes
        self.table = np.vstack([np.zeros(SIZE), rng.normal(0, 0.05, (len(hashes), SIZE))]).astype(np.float32)
        self.table[1:, 0] = first
        self.filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for kernel in self.filters.values():
            kernel[:, 0, :] += 0.3
        self.out = np.full(len(WIDTHS) * FILTERS, 0.05, np.float32)
        self.bias = np.float32(-2)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes).clip(max=max(0, len(self.hashes) - 1))
        return np.where(self.hashes[at] == hashes, at + 1, 0) if len(self.hashes) else np.zeros_like(hashes)

    def pooled(self, batch: Batch, rows: np.ndarray, where: bool = False):
        """Largest response of each filter in each text, and optionally at which word it starts."""
        words = self.table[rows].sum(axis=1)
        best, places = [], []
        for width, kernel in self.filters.items():
            answer = (words @ kernel[0])[batch.at]
            for j in range(1, width):
                answer[:-j] += (words @ kernel[j])[batch.at[j:]]
            top = np.maximum.reduceat(answer, batch.starts, axis=0)
            best.append(top)
            if where:
                text = np.repeat(np.arange(len(batch.starts)), np.diff(np.append(batch.starts, len(batch.at))))
                place = np.zeros(top.shape, np.int64)
                i, f = np.nonzero(answer == top[text])
                place[text[i], f] = i
                places.append(place)
        return np.concatenate(best, axis=1), places

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that a text is toxic, from 0 to 1."""
        batch = Batch(texts)
        best, _ = self.pooled(batch, self.rows(batch.hashes))
        return 1 / (1 + np.exp(-(np.maximum(best, 0) @ self.out + self.bias).astype(np.float64)))

    def learn(self, batch: Batch, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        best, places = self.pooled(batch, rows, where=True)
        active = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - labels) * weights / len(labels)
        back = (error[:, None] * self.out * (best > 0)).astype(np.float32)
        self.out -= rate * (error @ active)
        self.bias -= rate * error.sum()
        for k, (width, kernel) in enumerate(self.filters.items()):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                used = rows[batch.at[np.minimum(places[k] + j, len(batch.at) - 1)]]
                words = self.table[used].sum(axis=2)
                change = part[:, :, None] * kernel[j].T[None]
                kernel[j] -= rate * np.einsum("tf,tfs->sf", part, words)
                for h in range(used.shape[2]):
                    np.subtract.at(self.table, used[:, :, h], rate * change)
        self.table[0] = 0


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> TextCnn:
    """Fit the classifier; hashes found in fewer than MIN_TEXTS texts count as unseen.

    The first number of an embedding starts as the log ratio of how often
    toxic and other texts hold the hash.
    """
    labels, weights = np.asarray(labels, np.float32), np.asarray(weights, np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    groups = [order[i : i + 64] for i in range(0, len(order), 64)]
    batches = [Batch([texts[i] for i in g]) for g in groups]
    seen = [], []
    for group, batch in zip(groups, batches):
        text = np.repeat(np.arange(len(group)), np.diff(np.append(batch.starts, len(batch.at))))
        pairs = np.unique(text * np.int64(batch.distinct) + batch.at)
        text, word = np.divmod(pairs, batch.distinct)
        for column in batch.hashes.T:
            own = np.unique(np.stack([column[word], text]), axis=1)
            for label in (0, 1):
                seen[label].append(own[0][labels[group[own[1]]] == label])
    counts = [np.unique(np.concatenate(s), return_counts=True) if s else (np.empty(0, np.int64),) * 2 for s in seen]
    hashes, at = np.unique(np.concatenate([c[0] for c in counts]), return_inverse=True)
    clean, toxic = np.zeros(len(hashes)), np.zeros(len(hashes))
    clean[at[: len(counts[0][0])]] = counts[0][1]
    toxic[at[len(counts[0][0]) :]] = counts[1][1]
    kept = (clean + toxic >= MIN_TEXTS) & (hashes != 0)
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    model = TextCnn(hashes[kept], np.clip(ratio[kept], -1, 8) / 4, seed)
    rows = []
    for batch in batches:
        rows.append(model.rows(batch.hashes).astype(np.int32))
        batch.hashes = None
    weights = weights / weights.mean() if len(weights) else weights
    for epoch in range(epochs):
        for i in rng.permutation(len(batches)):
            model.learn(batches[i], rows[i], labels[groups[i]], weights[groups[i]], 0.5 / (1 + epoch))
    return model


def best_cut(counts: np.ndarray) -> float:
    """The score with the best F1, from how many clean and toxic texts (columns) have each score step (rows)."""
    clean, toxic = counts[::-1].cumsum(axis=0).T
    used = np.flatnonzero(counts[::-1].any(axis=1))
    f1 = 2 * toxic[used] / np.maximum(clean[used] + toxic[used] + toxic[-1], 1)
    best = int(np.argmax(f1))
    below = used[best + 1] if best + 1 < len(used) else STEPS
    # Halfway between the lowest step above the cut and the next one below that holds texts.
    return float(np.clip((2 * STEPS - 1 - used[best] - below) / 2 / STEPS, 0.35, 0.7))


def thresholds(scored: DataFrame) -> dict:
    """Per language the cut with the best F1 over all rows of ``scored``; key None has the cut over all languages.

    ``scored`` has ``lang``, ``score`` and ``toxic``.  Only counts by language
    and score step leave Spark, so the number of rows has no bound.
    """
    step = F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts: dict = {None: np.zeros((STEPS, 2), np.int64)}
    for row in scored.groupBy(F.col("lang").cast("string").alias("lang"), step.alias("step"), "toxic").count().collect():
        for language in {None, row["lang"]}:
            counts.setdefault(language, np.zeros((STEPS, 2), np.int64))[row["step"], row["toxic"]] += row["count"]
    if not counts[None][:, 1].any():
        return {None: 0.5}
    return {name: best_cut(own) for name, own in counts.items() if name is None or own[:, 1].sum() >= LEAST_TOXIC}


def known_labels(labels: DataFrame) -> DataFrame:
    """One row for each labelled id, toxic if any of its rows is, and whether it is kept aside to calibrate on."""
    aside = F.crc32(F.concat(F.lit("aside "), F.col("doc_id").cast("string"))) % 5 == 0
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    return known.withColumn("aside", aside)


def labelled_sample(documents: DataFrame, known: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> tuple[DataFrame, dict]:
    """One text of at most ``rows_per_label`` ids of either label, always the same ones, and the size of each class."""
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == y).orderBy(*order).limit(rows_per_label) for y in (0, 1)]
    texts = documents.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), sizes


def fit(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> tuple[TextCnn, dict]:
    """Train on a bounded sample of labelled documents and calibrate a threshold for each language.

    A fifth of all labelled documents is kept from training.  Spark scores
    every one of them, so thresholds follow the true share of toxic texts.
    Without labelled rows the score is constant and below every threshold.
    """
    known = known_labels(labels)
    sample, sizes = labelled_sample(documents, known.where(~F.col("aside")), rows_per_label)
    rows = sorted(sample.collect(), key=lambda r: r["doc_id"])
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    taken = np.maximum(np.bincount(toxic, minlength=2), 1)
    weights = np.array([sizes.get(y, 0) / taken[y] for y in (0, 1)])[toxic] if len(rows) else np.empty(0)
    model = train([r["text"] or "" for r in rows], toxic, weights)
    aside = documents.select("doc_id", "text", "lang").join(known.where("aside"), "doc_id")
    return model, thresholds(score_texts(aside, model, keep=["lang", "toxic"]))


def score_texts(df: DataFrame, model: TextCnn, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``; null counts as an empty text, which gets the score of a text without known words."""
    return map_texts(df, lambda: lambda texts: [model.score(texts)], [T.StructField("score", T.DoubleType())], text, keep)


def threshold_column(cuts: dict, language: str = "lang"):
    """The calibrated threshold of each row's language."""
    pairs = [x for name, cut in cuts.items() if name is not None for x in (F.lit(name), F.lit(cut))]
    known = F.create_map(*pairs)[F.col(language).cast("string")] if pairs else F.lit(None)
    return F.coalesce(known, F.lit(cuts[None]))


def held_out_fold():
    """Whether a document is kept out of training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose score stays below the threshold of their language, with their own columns."""
    model, cuts = fit(documents, labels)
    marked = documents.withColumn("whole row", F.struct(*(F.col(f"`{c}`") for c in documents.columns)))
    scored = score_texts(marked, model, keep=["whole row", "lang"])
    return scored.where(F.col("score") < threshold_column(cuts)).select("whole row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out, its score, the label at 0.5 and at its language's threshold."""
    documents = read_parquet_table(spark, root, "documents")
    model, cuts = fit(documents.where(~held_out_fold()), read_parquet_table(spark, root, "labels").where(~held_out_fold()))
    return score_texts(documents, model, keep=["doc_id", "lang"]).select(
        "doc_id",
        held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= threshold_column(cuts)).alias("over_threshold"),
    )

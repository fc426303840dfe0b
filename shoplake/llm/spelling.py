"""Groups of spelling variants: words one edit apart, each led by its most common form.

Words are compared as letter counts.  One inserted, deleted or replaced letter
changes the counts of two words by a squared distance of two at most, and a
product of two blocks of count vectors gives the distances of all their pairs.
Pairs within that distance are then checked letter by letter.

Blocks hold words with the same number of letters from each of a few fixed
groups, and so of one length.  An edit changes two of those numbers by one at
most, which leaves few blocks of the same and the adjacent lengths to compare.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored

WORD = re.compile("[a-zÀ-ÿ]+")
# Basic small letters and the characters from À to ÿ.
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
# Column of each Latin-1 code in the count vectors; 0 is for all others.
COLUMN = np.array([LETTERS.find(chr(c)) + 1 for c in range(256)])
SHORTEST = 5
LEAST_COUNT = 3
LEAD = 2
BLOCK_WORDS = 1024
MOST_GROUPS = 10
# Numbers of letters count up to this one in a block's key.
MOST_LETTERS = 63
COUNTED_AT_ONCE = 300_000
COMPARED_AT_ONCE = 8_000_000


def word_counts(df: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and common enough.

    Words are runs of the letters A to Z and the characters À to ÿ; only A to Z
    are lower-cased.  Null and empty texts have no words.
    """

    def rows(found: Counter):
        kept = [(w, n) for w, n in found.items() if len(w) >= shortest]
        words, counts = zip(*kept) if kept else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    def count(batches):
        found = Counter()
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                for t in batch.column(0).slice(lo, hi - lo).to_pylist():
                    found.update(WORD.findall((t or "").encode("utf-8", "replace").lower().decode()))
                if len(found) > COUNTED_AT_ONCE:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    counted = df.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _groups_for(words: int) -> int:
    """More words need more groups of letters, so that blocks keep some hundred words."""
    return min(MOST_GROUPS, max(1, round(math.log2(max(words, 1)) / 1.2 - 11)))


def _blocks(words: DataFrame, groups: int) -> DataFrame:
    """``key``, ``part`` and the words of each block, crowded keys split into parts of bounded size.

    ``codes`` holds a row of Latin-1 letters for each word, filled up with zeros, and ``n`` the words' counts.
    """
    key = F.lit(0).cast("long")
    for g in range(groups):
        others = F.translate("word", LETTERS[g::groups], "")
        in_group = F.least(F.char_length("word") - F.char_length(others), F.lit(MOST_LETTERS))
        key = key * (MOST_LETTERS + 1) + in_group
    keyed = words.select("word", "n", key.alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), "parts").alias("part")
    found = keyed.join(parts, "key").groupBy("key", part)
    found = found.agg(F.max(F.char_length("word")).alias("width"), F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    letters = F.array_join(F.transform("words", lambda w: F.rpad(w["word"], F.col("width"), "\0")), "")
    return found.select("key", "part", F.encode(letters, "ISO-8859-1").alias("codes"), F.col("words.n").alias("n"))


def _key_steps(groups: int) -> list[int]:
    """Differences from a block's key to those of blocks one edit away, one for each pair of blocks."""
    unit = [(MOST_LETTERS + 1) ** g for g in range(groups)]
    return [0, *unit, *(a - b for a in unit for b in unit if a > b)]


class _Block:
    """Words of a block as letter codes and as count vectors."""

    def __init__(self, codes: pa.Scalar, n: pa.Scalar):
        self.n = n.values.to_numpy()
        self.codes = np.frombuffer(codes.as_buffer(), np.uint8).reshape(len(self.n), -1)
        size, width = self.codes.shape
        self.length = np.count_nonzero(self.codes, axis=1)
        # Sums of squares stay exact in 32 bits up to 2,048 letters a word.
        kind = np.float32 if width <= 2048 else np.float64
        cells = COLUMN[self.codes] + (len(LETTERS) + 1) * np.arange(size)[:, None]
        counts = np.bincount(cells.ravel(), minlength=size * (len(LETTERS) + 1))
        self.counts = counts.reshape(size, -1)[:, 1:].astype(kind)
        self.squares = np.einsum("ij,ij->i", self.counts, self.counts)[:, None]

    def names(self, places: np.ndarray) -> list[str]:
        return [self.codes[x].tobytes().rstrip(b"\0").decode("latin-1") for x in places]


def _one_edit(a: _Block, b: _Block, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one letter; each word of ``b`` is as long as its partner or one letter longer."""
    width = max(a.codes.shape[1], b.codes.shape[1])
    short, long = (np.zeros((len(x.codes), width), np.uint8) for x in (a, b))
    short[:, : a.codes.shape[1]], long[:, : b.codes.shape[1]] = a.codes, b.codes
    out = np.zeros(len(i), bool)
    step = max(1, COMPARED_AT_ONCE // width)
    for lo in range(0, len(i), step):
        s, t = short[i[lo : lo + step]], long[j[lo : lo + step]]
        differ = s != t
        near = differ.sum(axis=1) == 1
        more = np.flatnonzero(a.length[i[lo : lo + step]] != b.length[j[lo : lo + step]])
        if len(more):
            # A longer word must go on like the shorter one after the letter it has more.
            first = differ[more].argmax(axis=1)[:, None]
            near[more] = ~((s[more, :-1] != t[more, 1:]) & (np.arange(width - 1) >= first)).any(axis=1)
        out[lo : lo + step] = near
    return out


def _near_pairs(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the words one edit apart."""
    # One product gives |x|^2 + |y|^2 - 2xy for all pairs.
    one = np.ones((1, 1), a.counts.dtype)
    left = np.hstack([a.counts * -2, a.squares, np.broadcast_to(one, a.squares.shape)])
    right = np.hstack([b.counts, np.broadcast_to(one, b.squares.shape), b.squares])
    distance = left @ right.T
    # Words of the same letters have distance zero and are never one edit apart.
    i, j = np.divmod(np.flatnonzero((distance <= 2) & (distance > 0)), len(b.n))
    longer = b.length[j] - a.length[i]
    near = np.zeros(len(i), bool)
    for up, x, y, p, q in ((longer >= 0, a, b, i, j), (longer < 0, b, a, j, i)):
        up &= abs(longer) <= 1
        if up.any():
            near[up] = _one_edit(x, y, p[up], q[up])
    return i[near], j[near]


def _strongest(a: _Block, b: _Block, i: np.ndarray, j: np.ndarray) -> list:
    """For each word of ``a`` in the pairs: the word, its pairs, and the most common partner's count and name."""
    order = np.lexsort((j, -b.n[j], i))
    i, j = i[order], j[order]
    own, at, times = np.unique(i, return_index=True, return_counts=True)
    return [a.names(own), times.tolist(), b.n[j[at]].tolist(), b.names(j[at])]


def near_words(words: DataFrame, groups: int | None = None) -> DataFrame:
    """``word``, ``n_near`` (words one edit away) and ``best`` (count and name of the most common of them).

    ``words`` has distinct words of LETTERS with their counts ``n``.  Words
    without a near word are left out.  ``groups`` of letters decide how many
    blocks there are, by default as the number of words asks for; the result is the same.
    """
    groups = groups or _groups_for(words.count())
    blocks = stored(_blocks(words, groups), "word-blocks")
    steps = F.explode(F.array(*(F.lit(s).cast("long") for s in _key_steps(groups)))).alias("step")
    left = blocks.select("key", "part", F.struct("codes", "n").alias("left"), steps).withColumn("key", F.col("key") + F.col("step"))
    right = blocks.select("key", F.col("part").alias("other"), F.struct("codes", "n").alias("right"))
    pairs = left.join(right, "key").where("step <> 0 or part <= other")
    own = (F.col("step") == 0) & (F.col("part") == F.col("other"))

    def compare(batches):
        for batch in batches:
            found = [[], [], [], []]
            for left, right, same in zip(*batch.columns):
                a, b = _Block(left["codes"], left["n"]), _Block(right["codes"], right["n"])
                i, j = _near_pairs(a, b)
                for side in ([(a, b, i, j)] if same.as_py() else [(a, b, i, j), (b, a, j, i)]) if len(i) else []:
                    for column, new in zip(found, _strongest(*side)):
                        column += new
                if len(found[0]) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["word", "n_near", "n", "name"])
                    found = [[], [], [], []]
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["word", "n_near", "n", "name"])

    found = pairs.select("left", "right", own.alias("same")).mapInArrow(compare, "word string, n_near long, n long, name string")
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), "name"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word that has a ``form``.

    Every turn replaces a word's root by the root of that root, so chains halve.
    A form is at least twice as common as its word; chains have no circles and
    are as long as the logarithm of the largest count at most.
    """
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not found.where("moved").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        found = stored(
            found.join(ahead, "root", "left").select(
                "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")
            ),
            "roots",
        )
    return found.select("word", "root")


def spelling_variants(
    df: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT, lead: int = LEAD, groups: int | None = None
) -> DataFrame:
    """Words of all texts with the more common word that each is a variant of.

    Returns ``word``, ``form`` (the most common word one edit away, the first in
    code-point order among equals, if it is ``lead`` times as common or more),
    ``root`` (the last word on the way from form to form), ``n``, ``n_near``
    (words one edit away) and ``form_n``.  A word without a form is its own
    root.  Repeated rows count as often as they occur; texts without words add
    nothing, and an empty table has no words.  ``lead`` must be above 1.
    """
    if lead <= 1:
        raise ValueError("lead must be above 1, or words could be each other's form")
    words = stored(word_counts(df, text, shortest, least), "words")
    near = near_words(words, groups)
    leads = -F.col("best.minus_n") >= lead * F.col("n")
    named = words.join(near, "word", "left").select(
        "word",
        F.when(leads, F.col("best.name")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.minus_n")).alias("form_n"),
    )
    named = stored(named, "forms")
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

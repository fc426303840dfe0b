"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shoplake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_all_pairs(texts, shortest=5, least=3):
    runs = re.compile("[A-Za-zÀ-ÿ]+")
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(small) for t in texts for w in runs.findall(t or ""))
    n = {w: c for w, c in n.items() if len(w) >= shortest and c >= least}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


def made_up_texts():
    """Words of few letters, many one edit apart, with very unequal counts (made up for the test)."""
    random.seed(4)
    words = ["".join(random.choices("abÀéÿ÷", k=random.choice([4, 5, 5, 6, 7]))) for _ in range(250)]
    words += ["a" * 70, "a" * 71, "a" * 70 + "b", "Strasse", "strasse", "ÉCOLE", "école", "Écol", "ÉcoLes"]
    texts = [" ".join(random.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=90)) for _ in range(60)]
    return [*texts, *[" ".join(words[-9:])] * 3, None, "", "... 12 !", texts[0], texts[0]]


@pytest.mark.parametrize("groups, block", [(6, 1024), (1, 7), (3, 16)])
def test_variants_equal_all_pairs(spark, monkeypatch, groups, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = made_up_texts()
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert sorted(map(tuple, spelling.spelling_variants(df, groups=groups).collect()), key=lambda r: r[0]) == by_all_pairs(texts)


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("few words",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []


def test_lead_must_be_above_one(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), lead=1)

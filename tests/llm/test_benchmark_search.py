"""Benchmark passages in texts, compared with a search of every passage for every item."""

from __future__ import annotations

import random

from shoplake.llm import decontamination


def test_reworded_item_without_its_rarest_words_is_found(spark):
    # Invented words; the text keeps an item's order and answer, but none of its 12 rarest words.
    item = [f"rare{i}" if i % 2 and i < 24 else f"word{i}" for i in range(30)]
    reworded = ["other" if w.startswith("rare") else w for w in item]
    docs = [(1, " ".join(reworded)), (2, " ".join(w for w in reversed(item) if w.startswith("rare")))]
    docs += [(i, f"word{i} apart") for i in range(3, 30)]
    bench = spark.createDataFrame([(0, " ".join(item), "word28 word29")], "item_id long, text string, answer string")
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench, answer="answer").collect()
    assert [tuple(r) for r in found] == [(1, 0, 0.6, True)]


def test_whole_items_equal_those_of_every_passage(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(decontamination, "ROWS_AT_ONCE", 5)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    items = [[rng.choice(words[: 20 if i % 3 else 300]) for _ in range(rng.randrange(4, 60))] for i in range(20)]
    docs = []
    for i in range(80):
        text = [rng.choice(words) for _ in range(rng.randrange(0, 400))]
        at = rng.randrange(len(text) + 1)
        text[at:at] = [w if rng.random() < 0.85 else "changed" for w in items[i % 20]]
        docs.append((i, text))

    half, every = decontamination.PASSAGE // 2, set()
    for doc, text in docs:
        for start in range(0, len(text), half):
            around = text[max(0, start - half) : start + 3 * half]
            every |= {(doc, i) for i, item in enumerate(items) if decontamination.common_words(item, around) >= decontamination.VERBATIM * len(item)}
    rows = spark.createDataFrame([(d, " ".join(t)) for d, t in docs], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.leaks(rows, bench).where(f"share >= {decontamination.VERBATIM}").collect()
    assert len(every) > 50 and {(r["doc_id"], r["item_id"]) for r in found} == every

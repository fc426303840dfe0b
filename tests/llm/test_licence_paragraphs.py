"""Licence notices that wrap, stand inside long paragraphs, or follow each other."""

from __future__ import annotations

import random

from shoplake.llm import licenses

HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License."""


def test_wrapped_and_embedded_notices(spark):
    # Invented filler around well-known notices.
    rng = random.Random(12)
    words = [a + b for a in ("ba", "ri", "to", "mel", "sun") for b in ("der", "ling", "mo", "vet", "kas", "pi")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, "\n\n".join(prose(rng.randrange(5, 90)) for _ in range(3))) for i in range(80)]
    docs += [(100, f"{prose(20)}\n\n{HEADER}\n\n{prose(30)}"), (101, f"{prose(333)} Released under the MIT License. {prose(200)}")]
    docs += [(102, "Licensed under the MIT License.\nLicensed under CC BY 4.0.\n" + prose(10)), (103, None), (104, ""), (105, "\n \n\n")]
    found = licenses.licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    places = sorted((r["doc_id"], r["paragraph"], r["first_word"], r["family"]) for r in found)
    assert places == [(100, 1, 5, "GPL"), (101, 0, 333, "MIT"), (102, 0, 0, "MIT"), (102, 0, 5, "CC BY")]


def test_windows_cover_every_word():
    for n in (0, 1, 20, 39, 40, 41, 60, 61, 99, 400):
        covered = {start + i for _, start, words in licenses.windows_of("x " * n) for i in range(len(words))}
        assert covered == set(range(n))
    assert max(len(licenses.words_of(n)) for own in licenses.NOTICES.values() for n in own) <= licenses.WINDOW - licenses.STEP


def test_no_rows(spark):
    assert licenses.licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0

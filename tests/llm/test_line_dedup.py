"""Repeated lines against comparisons of all pairs."""

import random

import pytest

from shoplake.llm import line_dedup
from shoplake.llm.line_dedup import MIN_CHARS, repeated_lines, within_edits, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "ß"]) + text[at + rng.randrange(2) :]
    return text


def test_banded_distance_equals_full_table():
    rng = random.Random(3)
    for _ in range(4000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b, limit = edited(rng, a, rng.randint(0, 4)), rng.randint(0, 3)
        assert within_edits(a, b, limit) == (distance(a, b) <= limit), (a, b, limit)


def expected(docs, limit=2):
    """Dropped (document, position) pairs, by comparing every line with every other."""
    lines = [(d, i, x) for d, t in docs if d is not None and t for i, x in enumerate(t.split("\n")) if x]
    lines = sorted(set(lines))
    group = list(range(len(lines)))
    changed = True
    while changed:
        changed = False
        for i in range(len(lines)):
            for j in range(i):
                allowed = limit if min(len(lines[i][2]), len(lines[j][2])) >= MIN_CHARS else 0
                if group[i] != group[j] and distance(lines[i][2], lines[j][2]) <= allowed:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {lines[i][:2] for i in range(len(lines)) if group[i] != i}


@pytest.mark.parametrize("paired", [1024, 3])
def test_same_lines_as_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(line_dedup, "PAIRED", paired)
    rng = random.Random(paired)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(34, 44))) for _ in range(5)]
    docs = [(i, "\n".join(edited(rng, rng.choice(base), rng.randint(0, 3)) for _ in range(3))) for i in range(12)]
    docs += [(90, None), (91, ""), (None, base[0]), (92, "short\nshort"), (93, base[1] + "\n" + base[1]), (93, base[1])]
    found = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {(r["doc_id"], p) for r in found.collect() for p in r["dropped"]} == expected(docs)


def test_short_lines_repeat_if_equal(spark):
    rows = [(1, "Menu\n\nRead more here"), (2, "Menu\nMenus\n\nRead more there"), (3, "own\nMenu")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, rows[0][1]), (2, "Menus\n"), (3, "own")]


def test_rows_and_columns_stay(spark):
    line = "a line that is long enough to be called repeated"
    rows = [(1, line + "\nshort", "x"), (2, "own words\n" + line, None), (3, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    assert sorted(map(tuple, without_repeated_lines(df).collect())) == [(1, rows[0][1], "x"), (2, "own words", None), (3, None, "z")]
    assert repeated_lines(df.limit(0)).count() == 0

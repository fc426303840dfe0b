"""Text and vector operators against plain versions, exact round trips and held-out labels, with odd rows."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe, decontamination, licenses, nearest, sharding, simhash, toxicity
from shoplake.llm.common import components

WORDS = ["river", "stone", "amber", "cloud", "meadow", "quartz", "willow", "harbor", "copper", "lantern", "thistle", "marble"]


def prose(rng, n, more=2000):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(more)) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (-5, 100), (100, -5)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: -5 for i in [-5, *range(100, 120)]}}


def test_tokens_equal_the_library(spark, vocabulary):
    rng = random.Random(1)
    letters = "aAbBé́ΣσςİIß１٣½'\x1c\x85  \n.,!?-'s't0123世界한😀‍"
    texts = ["", "  ", "<|endoftext|>", "a<|startoftext|>B <|EndOfText|>", "x" * 3000, "thin" * 900, "don't I'LL", None]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    library = Tokenizer.from_file(vocabulary)
    encoded = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), vocabulary)
    assert encoded.columns == ["doc_id", "text", "token_ids", "decoded"]
    for row in encoded.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(encoded.drop("decoded"), vocabulary).where("decoded is null").count() == 0
    assert encoded.limit(0).count() == 0


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    docs = [(i, prose(rng, 60)) for i in range(30)]
    docs += [(100 + i, " ".join(w for j, w in enumerate(docs[i % 5][1].split()) if j != i)) for i in range(40)]
    docs += [(200, None), (201, ""), (202, " \t"), (203, "One"), (204, "one"), (205, docs[0][1].upper())]
    found = simhash.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    prints = {d: simhash.fingerprint(t or "") for d, t in docs}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group
    assert {r["doc_id"]: r["fingerprint_bits"] % 2**64 for r in found.collect()} == prints


def test_toxicity_learns_and_keeps_columns(spark):
    # Invented texts; "grumblefoot" stands for an insult.
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(900):
        toxic = int(i % 3 == 0)
        words = prose(rng, 40, 30).split()
        if toxic:
            words[rng.randrange(40)] = "grumblefoot" + rng.choice(["", "s", "ed"])
        docs.append((i, " ".join(words), ["en", "fr", None][i % 4 % 3], "kept"))
        labels.append((i, toxic))
    docs += [(9000, None, "en", None), (9001, "", None, None), (9001, "", None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, score string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    learned = marks.where("doc_id < 600")
    model, cuts = toxicity.fit(df, learned)
    held = {d: t for d, t in labels if d >= 600}
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(df, model).collect()}
    assert np.mean([(scores[d] >= 0.5) == t for d, t in held.items()]) > 0.95
    kept = toxicity.without_toxic(df, learned)
    assert kept.columns == df.columns
    assert {r["score"] for r in kept.collect()} == {"kept", None}
    assert kept.where("doc_id >= 9000").count() == 3
    assert toxicity.without_toxic(df, learned.limit(0)).count() == len(docs)


def test_nearest_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(240, 8)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] + [1.0] * 7), (380, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest.nearest(df.where("vec_id % 20 = 0"), df, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(np.float64)
    assert set(found) == set(range(0, 240, 20))
    for q, got in found.items():
        score = (exact[q] * exact).sum(axis=1)
        assert got == [i for i in np.lexsort((np.arange(240), -score)) if i != q][:7]
    assert nearest.nearest(df.limit(0), df).count() == 0


def test_shards_even_and_reproducible(spark):
    for size in (0, 1, 2, 7, 100, 1000):
        assert sorted(sharding.permute(np.arange(size), size)) == list(range(size))
    rows = [(i, "same") for i in range(97)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    first, again = (
        sorted(map(tuple, sharding.assign_shards(x, ["doc_id"], 6).select("doc_id", "shard", "slot").fillna(-1).collect()))
        for x in (df, df.repartition(7))
    )
    assert first == again
    slots: dict = {}
    for _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    assert len(slots) == 6 and all(sorted(s) == list(range(len(s))) and len(s) in (16, 17) for s in slots.values())
    assert sharding.assign_shards(df.limit(0), ["doc_id"]).count() == 0


def test_leaks_verbatim_and_reworded(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, 30) + ". " + prose(rng, 6)) for i in range(5)] + [(8, None), (9, "")]
    words = items[1][1].split()
    reworded = " ".join(w if i % 4 or i > 28 else "other" for i, w in enumerate(words))
    docs = [(1, f"{prose(rng, 100)} {items[0][1]} {prose(rng, 33)}"), (2, prose(rng, 50) + " " + reworded), (3, prose(rng, 300))]
    docs += [(4, None), (5, ""), (None, items[2][1]), (6, items[3][1].upper()), (6, items[3][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(df, bench).collect()} == {(1, 0), (2, 1), (6, 3)}
    assert {r["doc_id"] for r in decontamination.without_leaks(df, bench).collect()} == {3, 4, 5, None}
    assert decontamination.leaks(df, bench.limit(0)).count() == 0


def test_licence_families(spark):
    rng = random.Random(9)
    docs = [(i, "\n".join(prose(rng, 12) for _ in range(4))) for i in range(60)]
    docs += [(100, "first\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0."), (102, None), (103, "")]
    docs += [(104, "You need a license to drive under the old bridge.")]
    found = licenses.licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(100, 0, "MIT"), (101, 0, "CC BY-NC")}


def test_word_hash_is_stable():
    assert toxicity.word_hashes("river")[0] == zlib.crc32(b"river")

"""Token files give back every token, alone or in runs, and equal the tokenizers library."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import token_files as tf


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tf.default_tokenizer())


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 1 << 31])
def test_any_run_of_tokens_is_read_directly(top):
    random.seed(top)
    docs = [[random.randrange(top) for _ in range(n)] for n in (0, 1, 700, 3, 1025)]
    file = tf.TokenFile(tf.pack_file(3, 1, [5, None, 7, 7, 9], [np.array(d, "<u4").tobytes() for d in docs]))
    flat = sum(docs, [])
    assert (file.part, file.number, file.doc_ids) == (3, 1, [5, None, 7, 7, 9])
    assert [file.document(i).tolist() for i in range(5)] == docs
    for i in [0, 1, 511, 512, 513, len(flat) - 1]:
        assert file.tokens(i, i + 1).tolist() == [flat[i]]
    for _ in range(50):
        a, b = sorted(random.sample(range(len(flat) + 1), 2))
        assert file.tokens(a, b).tolist() == flat[a:b]


def test_pieces_encode_like_whole_texts(library):
    parts = ["a", " ", "  ", "\n", "\t", "word", "Été", "don't", "12", "!?", "\x1c", " ", "<|endoftext|>", "中文", "🙂", "\x85", "　"]
    random.seed(1)
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(4000)] + ["", " ", "x " * 3000, "y" * 5000]
    encoder = tf.PieceEncoder(tf.default_tokenizer())
    got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def _rows(spark, rows, **options):
    folder = tempfile.mkdtemp(prefix="shoplake-test-") + "/files"
    df = spark.createDataFrame(rows, "doc_id long, text string, part string")
    tf.write_token_files(df, folder, tf.default_tokenizer(), **options)
    return folder, tf.add_starts(tf.read_token_files(spark, folder)).orderBy("start").collect()


def test_files_hold_documents_in_order(spark, library):
    rows = [(i, f"Text number {i}, repeated. " * (i % 7), "x") for i in range(60, 0, -1)] + [(None, "no id", "x"), (7, "again", None), (61, None, "")]
    folder, found = _rows(spark, rows, tokens_per_file=40)
    assert sum(name.startswith("part-") for name in os.listdir(folder)) > 20
    assert [r.doc_id for r in found] == sorted([r[0] for r in rows], key=lambda d: -1 if d is None else d)
    start, texts = 0, {(r[0], zlib.crc32(np.array(library.encode(r[1] or "").ids + [0], "<u4").tobytes())) for r in rows}
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert {(r.doc_id, zlib.crc32(r.tokens)) for r in found} == texts


def test_no_documents_give_no_tokens(spark):
    assert _rows(spark, [])[1] == []


def test_documents_of_a_table(spark, library, tmp_path):
    rows = [(3, "Third text"), (1, "first  text\n"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in tf.document_token_files(spark, str(tmp_path)).collect()}
    start, expected = 0, {}
    for doc, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected

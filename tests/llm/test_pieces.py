"""SentencePiece encoding and decoding against the sentencepiece library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from retailfold.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
FRAGMENTS = ["a", "b", "hn", "Jo", " ", "  ", "the", "ing", "1", "\n", "é", "中", "的", "😀", "_", ")", ";", "▁", "     ", "Er", "ror", "пр", "е", "\x00"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " ", "▁", "\n", "<s></s><0x0A>", "�", "Johnjohn" * 40, "ha" * 500, "-" * 81, "中文字測試" * 30, "a" * 5000]
    return odd + [" " * n + "x" * (n % 2) for n in range(40)] + ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randrange(150))) for _ in range(500)]


@pytest.mark.parametrize("block", [1 << 21, 40])
def test_ids_and_texts_equal_the_library(library, texts, monkeypatch, block):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block)
    model = pieces.PieceModel(PATH)
    ids, offsets = pieces.encode_texts(model, pa.array(texts, pa.string()))
    want = library.encode([t or "" for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
    assert pieces.decode_ids(model, ids, offsets).to_pylist() == library.decode(want)


def test_bytes_without_a_character_are_replaced_one_by_one(library):
    model = pieces.PieceModel(PATH)
    rows = [[229, 3 + 0xE4, 3 + 0xB8], [3 + 0xE4, 3 + 0xB8, 3 + 0xAD], [3 + 0xF0, 3 + 0x9F, 300, 3 + 0x80], [0], [259, 300], []]
    offsets = np.cumsum([0, *map(len, rows)])
    assert pieces.decode_ids(model, np.concatenate(rows).astype(np.int64), offsets).to_pylist() == library.decode(rows)


def test_documents_keep_their_rows(spark, library):
    rows = [(1, "one two"), (1, "one two"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = pieces.decode_documents(pieces.encode_documents(docs, PATH), PATH)
    end = [library.eos_id()]
    assert sorted((r.doc_id, r.ids, r.text) for r in found.collect()) == [(1, library.encode("one two") + end, "one two")] * 2 + [(2, end, ""), (3, end, "")]
    assert pieces.encode_documents(docs.limit(0), PATH).count() == 0
    assert [tuple(r) for r in pieces.decode_documents(spark.createDataFrame([(5, None)], "doc_id long, ids array<int>"), PATH).collect()] == [(5, [], "")]

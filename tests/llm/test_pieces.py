"""Encoding and decoding against the sentencepiece library."""

import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from collospark.llm.pieces import Encoder, PieceModel, decode_documents, decode_ids, encode_documents
from collospark.llm.queries import piece_model_path


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_model_path()


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_same_ids_and_text_as_the_library(path, library):
    model, rng = PieceModel(path), random.Random(7)
    letters = [*"abcdethe  inon▁\nréñß漢字１23.,!?👍", "ing", " of", "    "]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["", " ", "a", "\n", "▁▁a ▁", "<s> </s><0x41>", "\x00", "a" * 5000, " " * 1000, "ab" * 999]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    expected = library.encode(texts, add_bos=True, add_eos=True)
    for text, ids, right in zip(texts, Encoder(model).encode(texts), expected, strict=True):
        assert ids.tolist() == right, text
        assert decode_ids(model, ids) == library.decode(right)


def test_long_runs_take_linear_time(path, library):
    encoder, rng = Encoder(PieceModel(path)), random.Random(9)
    runs = [1, 2, 15, 16, 17, 47, 48, 49, 64, 150, 777]
    texts = ["".join(rng.choice(" #-=a▁") * rng.choice(runs) + rng.choice(["", "the", "\n", "é"]) for _ in range(6)) for _ in range(300)]
    texts += [" " * 1_000_000, " " * 1_000_000 + "word", "#" * 20_000]
    start = time.monotonic()
    got = [encoder.encode([text])[0].tolist() for text in texts]
    assert time.monotonic() - start < 20  # merging one pair after another in arrays took hours
    assert got == library.encode(texts, add_bos=True, add_eos=True)


def test_decoding_any_ids(path, library):
    model, rng = PieceModel(path), random.Random(3)
    some = [0, 1, 2, 3 + 0x20, 3 + 0xE6, 3 + 0xBC, 3 + 0xA2, 259, 278]
    for _ in range(3000):
        ids = [rng.choice(some) if rng.random() < 0.8 else rng.randrange(32000) for _ in range(rng.randint(0, 7))]
        assert decode_ids(model, np.array(ids, "<u4")) == library.decode(ids), ids


def test_documents_round_trip(make_docs, odd_rows, path, library):
    got = decode_documents(encode_documents(make_docs(odd_rows), path), path).collect()
    expected = [(i, t or "", library.encode(t or "", add_bos=True, add_eos=True)) for i, t, *_ in odd_rows]
    expected = sorted((str(i), len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids)) for i, _, ids in expected)
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), r.text) for r in got) == expected
    assert decode_documents(encode_documents(make_docs([]), path), path).count() == 0

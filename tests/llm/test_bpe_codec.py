"""Byte-level BPE ids against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest

from revlens.llm import bpe_codec
from revlens.llm.queries import BYTE_BPE


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def _ids(data: bytes) -> list[int]:
    return np.frombuffer(data, dtype="<u4").tolist()


def test_ids_equal_the_librarys(definition, library):
    codec = bpe_codec.load(definition)
    draw = random.Random(5)
    alphabets = ["ab", "the ing'sdll\n\t 012", "aeiou nrst", "éüßñ€漢字🙂 a \u0085", "0.,;!?-  x"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(80))) for _ in range(2000)]
    texts += ["a<|endoftext|> \n<|endoftext|><|endoftext|", "  ", "x" * 50_000, "ab" * 30_000, "word " * 5000]
    for text in texts:
        ids = codec.encode(text)
        assert _ids(ids) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_long_texts_are_cut_where_pieces_begin(definition, library, monkeypatch):
    monkeypatch.setattr(bpe_codec, "WINDOW", 7)
    text = "It's  a\n\n long   text, with 12 345 numbers!  And  spaces  " * 3
    codec = bpe_codec.load(definition)
    assert _ids(codec.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(codec.encode(text)) == text


def test_ids_that_cut_a_character_decode_to_replacements(definition, library):
    codec = bpe_codec.load(definition)
    ids = _ids(codec.encode("a🙂"))[:-1]
    assert codec.decode(np.array(ids, dtype="<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_a_merge_order_that_no_training_gives_is_refused():
    made_up = ('{"added_tokens": [], "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": false}, "model": '
               '{"type": "BPE", "vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, "merges": ["ab c", "a b"]}}')
    with pytest.raises(ValueError):
        bpe_codec.Codec(made_up)


def test_frames_with_odd_rows(spark, documents, definition):
    texts = [None, "", "same text", "same text", "z" * 200_000]
    rows = bpe_codec.decode(bpe_codec.encode(documents(texts, ids=[1, None, 3, 3, 5]), definition), definition, text_col="back")
    found = rows.select("doc_id", "text", "back", "shard", "size").collect()
    assert sorted(((r.text or ""), r.back) for r in found) == sorted((t or "", t or "") for t in texts)
    assert {r.shard for r in found} == {"x"}
    assert bpe_codec.encode(documents([]), definition).count() == 0
    gone = spark.createDataFrame([(None,)], "ids binary")
    assert bpe_codec.decode(gone, definition).first().text is None

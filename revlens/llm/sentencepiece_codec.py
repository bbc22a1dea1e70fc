"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf message. Its parts are rebuilt as a fast tokenizer: the character map
of the normaliser, the marker that stands for a space, the pieces with their scores (unigram
models) or the merges that follow from them (byte-pair models), and bytes for unknown characters.
Every text is decoded again and compared with the original, and the sentencepiece library verifies
the ids of every text.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from revlens.session import ship_package

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
MAX_MODEL_BYTES = 64 << 20
BATCH_CHARS = 1 << 20
KNOWN_WORDS = 600_000


def _fields(data: bytes):
    """``(number, value)`` of each field in a protobuf message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value = varint()
        elif kind == 2:
            size = varint()
            value, at = data[at:at + size], at + size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = data[at:at + size], at + size
        else:
            raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


@dataclass
class Model:
    """The parts of a SentencePiece model that encoding needs."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    suffix_marker: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> "Model":
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
                model.suffix_marker = bool(trainer.get(24, 0))
            elif number == 3:
                normaliser = dict(_fields(value))
                model.charsmap = normaliser.get(2, b"")
                model.dummy_prefix = bool(normaliser.get(3, 1))
                model.squeeze_spaces = bool(normaliser.get(4, 1))
                model.escape_spaces = bool(normaliser.get(5, 1))
        return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    known = {p for p, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((-score, i, piece) for i, (piece, score, kind) in enumerate(pieces) if kind == NORMAL and len(piece) > 1)
    return [(p[:k], p[k:]) for _, _, p in ranked for k in range(1, len(p)) if p[:k] in known and p[k:] in known]


def build_tokenizer(model: Model) -> Tokenizer:
    """A tokenizer that gives the model's ids. Raises ValueError for kinds that it cannot rebuild."""
    if model.kind not in (UNIGRAM, BPE) or model.suffix_marker or not model.escape_spaces:
        raise ValueError("only unigram and byte-pair models that mark spaces before words are supported")
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        vocabulary = [(piece, score) for piece, score, _ in model.pieces]
        tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=unknown, byte_fallback=model.byte_fallback))
    else:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, _merges(model.pieces), unk_token=model.pieces[unknown][0],
                                         fuse_unk=True, byte_fallback=model.byte_fallback, cache_capacity=0))
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


def read_model(spark, path: str) -> bytes:
    """The model file's bytes, from any file system that Spark reads."""
    row = spark.read.format("binaryFile").load(path if "://" in path else f"file://{os.path.abspath(path)}").first()
    if row["length"] > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
    return bytes(row["content"])


def _batches(texts: list[str]):
    """Runs of texts with about BATCH_CHARS characters; a longer text is a run by itself."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


class Codec:
    """Encodes batches of texts.

    If no piece of the model reaches over the start of a word, words are encoded one by one, each
    distinct word once, and remembered; otherwise whole texts are. ``reference``, a sentencepiece
    processor, is then asked for each distinct word as well.
    """

    words = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

    def __init__(self, data: bytes, reference=None):
        self.model = Model.parse(data)
        self.tokenizer = build_tokenizer(self.model)
        self.inner = build_tokenizer(self.model)  # takes normalised text
        self.inner.normalizer = normalizers.Sequence([])
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _, _ in self.model.pieces)
        parts = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else " \u2047 ".encode() if kind == UNKNOWN
                 else p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces]
        self.bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.size = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.size) - self.size
        # Bytes, not lists: the garbage collector then need not visit each word.
        self.ids: dict[str, bytes] = {}
        self.reference = reference
        # Words stand for whole texts only if the normaliser does no more than mark spaces.
        self.ask_words = (reference is not None and self.by_word and self.model.dummy_prefix
                          and not self.model.charsmap and not self.model.squeeze_spaces)
        self.suspect: set[str] = set()  # words on which the reference disagrees

    def _normal(self, text: str) -> str:
        if self.model.charsmap or self.model.squeeze_spaces or not self.model.dummy_prefix:
            return self.tokenizer.normalizer.normalize_str(text)
        return MARK + text.replace(" ", MARK) if text else ""

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each array of ids, from the bytes of its pieces."""
        texts = []
        for i in ids:
            size = self.size[i]
            ends = np.cumsum(size)
            at = np.repeat(self.start[i] - ends + size, size) + np.arange(ends[-1] if len(i) else 0)
            text = self.bytes[at].tobytes().decode("utf-8", "replace")
            texts.append(text[1:] if self.model.dummy_prefix and text[:1] == " " else text)
        return texts

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """The ids of each text, and the text that they decode to."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = [np.array(e.ids, dtype=np.int32) for e in found]
            return ids, self.decode(ids)
        parts = [self.words.findall(self._normal(t)) for t in texts]
        if len(self.ids) > KNOWN_WORDS:
            self.ids.clear()
        new = list(set(chain.from_iterable(parts)).difference(self.ids))
        for start in range(0, len(new), 1000):
            some = new[start:start + 1000]
            asked = self.reference.encode([word[1:] for word in some], num_threads=1) if self.ask_words else repeat(None)
            for word, found, other in zip(some, self.inner.encode_batch_fast(some, add_special_tokens=False), asked):
                ids = found.ids
                self.ids[word] = array("i", ids).tobytes()
                if other is not None and other != ids and word.strip(MARK):
                    self.suspect.add(word)
        ids = [np.frombuffer(b"".join(map(self.ids.__getitem__, part)), dtype=np.int32) for part in parts]
        return ids, self.decode(ids)


    def agrees(self, text: str, ids: np.ndarray) -> bool:
        """Whether the reference gives the ids that ``encode`` gave for a text.

        No piece reaches over the start of a word, so a text whose words all agree does too. Spaces at
        the end are no word that the reference can be asked for, so such texts are compared whole.
        """
        if self.ask_words and text[-1:] not in (" ", MARK):
            if not self.suspect or self.suspect.isdisjoint(self.words.findall(self._normal(text))):
                return True
        return self.reference.encode(text) == ids.tolist()


_LOADED: dict[str, Codec] = {}


def _load(data: bytes) -> Codec:
    """The codec of a model with its sentencepiece processor, built once a process."""
    from sentencepiece import SentencePieceProcessor

    key = sha256(data).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Codec(data, SentencePieceProcessor(model_proto=data))
    return _LOADED[key]


def encode(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", threads: int = 1) -> DataFrame:
    """``(id, ids, n_tokens, round_trip, parity)`` for every document.

    ``round_trip``: decoding the ids gives the text again. ``parity``: the sentencepiece library
    gives the same ids. A null or empty text has no ids. ``threads`` encode a batch at once; it should
    match ``spark.task.cpus``. Ids may repeat or be null.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(parts):
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        codec = _load(shared.value)
        for part in parts:
            start = 0
            for texts in _batches(part["text"].tolist()):
                # Rows leave with their run of texts, so that a worker holds the ids of one run only.
                ids, back = codec.encode(texts)
                yield pd.DataFrame({"id": part["id"].iloc[start:start + len(texts)], "ids": ids, "n_tokens": [len(i) for i in ids],
                                    "round_trip": [a == b for a, b in zip(back, texts)],
                                    "parity": [codec.agrees(t, i) for t, i in zip(texts, ids)]})
                start += len(texts)

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(run, f"id {kind}, ids array<int>, n_tokens int, round_trip boolean, parity boolean")
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """The rows with a ``text`` decoded from their ids; null ids give a null text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        codec = _load(shared.value)
        return pd.Series([None if i is None else codec.decode([np.asarray(i, dtype=np.int32)])[0] for i in ids])

    return encoded.withColumn("text", text_of(ids_col))

"""Byte-level BPE ids by backtracking over longest token matches, and texts from ids by an offset table.

An Aho-Corasick automaton over the vocabulary finds the longest token at every place of a piece. A
row of tokens is the piece's merge result exactly when every two neighbours fit: no merge would have
reached over their border. So the encoder takes the longest token that fits the one before, steps
back where none does, and never tries a dead end twice. That takes linear time in the piece's
length, where merging pair by pair does not.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import ship_package

# How byte-level vocabularies cut a text into pieces; no token reaches over a cut.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = regex.compile(r"(?<=\S) (?=\S)")  # always the start of a piece
WINDOW = 1 << 20  # characters cut into pieces at once
KNOWN_PIECES = 500_000
LONG_PIECE = 64  # longer pieces are rare and not remembered
NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Ids of pieces as bytes, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(piece.encode("utf-8", "replace").decode("latin-1"))).tobytes()
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder of a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, added = data["model"], data.get("added_tokens") or []
        settings = data.get("pre_tokenizer") or {}
        if (model["type"] != "BPE" or settings.get("type") != "ByteLevel" or settings.get("add_prefix_space")
                or not settings.get("use_regex", True) or data.get("normalizer") or model.get("ignore_merges")
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("not a plain byte-level BPE vocabulary")
        alphabet = byte_alphabet()
        ids = {"".join(chr(alphabet[c]) for c in token): i for token, i in model["vocab"].items() if alphabet.keys() >= set(token)}
        texts = {i: t.encode("latin-1") for t, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if added else None

        self.merged, self.parts, self.made = {}, {}, {}  # pair: (when, token); token: its pair; token: when
        for when, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = (model["vocab"][t] for t in (left, right, left + right))
            self.merged[a, b], self.parts[whole], self.made[whole] = when, (a, b), when
        if len(self.made) < len(self.merged) or any(self.made.get(p, -1) >= self.made[t] for t, pair in self.parts.items() for p in pair):
            raise ValueError("a token is made twice, or before its parts")
        self.fits = lru_cache(1 << 20)(self._fits)

        usable = {t: i for t, i in ids.items() if len(t) == 1 or (i in self.made and self._fits(*self.parts[i], self.made[i]))}
        self.size = {i: len(t) for t, i in usable.items()}
        self.shorter = {i: next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None) for t, i in usable.items()}
        self.longest = ahocorasick.Automaton()
        for token, i in usable.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.known = _Remembered(self.merge)

        # The offset table: all tokens' bytes in a row, and where each begins.
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(max(texts) + 1)), dtype=np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(texts.get(i, b"")) for i in range(max(texts) + 1)])])

    def _fits(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge made earlier than ``before`` reaches over the border of tokens a and b.

        Undoes the two tokens' merges from the last to the first. What then stands at the border are
        the parts that once met there; a merge of two such parts counts if it came before both went
        into larger ones. Of two equal merges the left one is made first.
        """
        until_a = until_b = before
        while True:
            when = self.merged.get((a, b), NEVER)
            if when < until_a and when <= until_b and when < before:
                return False
            made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until_a, a = made_a, self.parts[a][1]
            else:
                until_b, b = made_b, self.parts[b][0]

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece, given as a string with one character a byte."""
        longest = [0] * len(piece)
        for end, token in self.longest.iter(piece):
            longest[end + 1 - self.size[token]] = token
        found, at, token = [], 0, longest[0]
        dead = bytearray(len(piece) + 1)
        while at < len(piece):
            while token is not None:
                end = at + self.size[token]
                if not dead[end] and (not found or self.fits(found[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = found.pop()
                at -= self.size[token]
            else:
                found.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
        return found

    def _plain(self, text: str) -> bytes:
        parts, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + WINDOW) if len(text) - at > WINDOW else None
            end = cut.start() if cut else len(text)
            parts += map(self.known.__getitem__, PIECE.findall(text, at, end))
            at = end
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of a text as unsigned 32-bit integers; the names of special tokens in it become those tokens."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        if not self.split or not self.split.search(text):
            return self._plain(text)
        names = self.split.findall(text)
        return b"".join(self._plain(part) + self.special.get(name, b"")
                        for part, name in zip(self.split.split(text), [*names, ""]))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        parts = []
        for at in range(0, len(ids), 4 * WINDOW):
            some = np.frombuffer(ids[at:at + 4 * WINDOW], dtype="<u4")
            start, size = self.starts[some], self.starts[some + 1] - self.starts[some]
            shift = np.repeat(start - np.cumsum(size) + size, size)
            parts.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


_LOADED: dict[str, Codec] = {}


def load(definition: str) -> Codec:
    """The codec of a vocabulary, built once a process."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Codec(definition)
    return _LOADED[key]


def encode(documents: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The rows with their text's ids as little-endian unsigned 32-bit integers in a binary column.

    ``definition`` is the vocabulary's JSON. A null or empty text has no ids and gives empty bytes.
    The other columns, ids of documents included, may hold anything and pass through; a column named
    ``ids_col`` is replaced. ``numpy.frombuffer(ids, "<u4")`` reads a value.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        codec = load(shared.value)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return documents.withColumn(ids_col, ids_of(text_col))


def decode(encoded: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The rows with the text of their ids; null ids give a null text. A column named ``text_col`` is replaced."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        codec = load(shared.value)
        return pd.Series([None if i is None else codec.decode(bytes(i)) for i in ids], dtype=object)

    return encoded.withColumn(text_col, text_of(ids_col))

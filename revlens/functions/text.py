"""Text expressions: word normalisation, tokenising, stop words, reply cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stop list: 12 English and 21 Indonesian words. The
# negators tidak, gak, ga and belum are on it, so "tidak bagus" counts "bagus".
STOP_WORDS = (
    "a", "an", "and", "the", "is", "it", "in", "on", "for", "with", "to", "of",
    "dan", "di", "ini", "itu", "yg", "yang", "ke", "dari", "dengan", "saya", "ga", "gak",
    "tidak", "tapi", "sudah", "belum", "juga", "sangat", "sekali", "banget", "untuk",
)

# Words that negate the word after them.
NEGATORS = ("tidak", "gak", "ga", "belum")

# Characters kept by normalisation: ASCII letters and the six ASCII
# white-space characters (space, tab, newline, vertical tab, form feed, CR).
KEPT_CHARS = "A-Za-z \\t\\n\\x0B\\f\\r"
# All other characters, listed as ranges: Java matches the negated class about ten times slower.
DELETED_CHAR_RE = "[\\x00-\\x08\\x0E-\\x1F!-@\\[-`{-\\x{10FFFF}]+"
KEPT_CHAR_RE = f"[{KEPT_CHARS}]"

# Unicode white space as a str.strip() would remove it: the Unicode
# White_Space class plus the four ASCII information separators.
_UNICODE_WS = "[\\s\\x1C-\\x1F]"
_STRIP_RE = f"(?U)^{_UNICODE_WS}+|{_UNICODE_WS}+$"
BLANK_RE = f"(?U)^{_UNICODE_WS}*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(col_of(text), _STRIP_RE, "")


def squeeze_spaces(text: Column | str) -> Column:
    """Each run of Unicode white space as one space, none at the ends."""
    return F.trim(F.regexp_replace(col_of(text), f"(?U){_UNICODE_WS}+", " "))


def is_blank(text: Column | str) -> Column:
    """True for empty or all-white-space text, null for null."""
    return col_of(text).rlike(BLANK_RE)


def normalize_text(text: Column | str) -> Column:
    """Delete every character but ASCII letters and ASCII white space, then lower-case.

    Deleted characters join their neighbours: ``'bagus,cepat'`` ->
    ``'baguscepat'``, ``'café'`` -> ``'caf'``; tabs and newlines stay.
    """
    return F.lower(F.regexp_replace(col_of(text), DELETED_CHAR_RE, ""))


def word_pieces(text: Column | str) -> Column:
    """Normalised text split on the single space character (empty pieces included)."""
    return F.split(normalize_text(text), " ")


def is_token(word: Column | str, stop_words=STOP_WORDS) -> Column:
    """A piece survives when it is non-empty and not a stop word."""
    word = col_of(word)
    return word.isNotNull() & (word != "") & ~word.isin(list(stop_words))


def token_array(text: Column | str, stop_words=STOP_WORDS) -> Column:
    """The surviving tokens of one text, in text order, as an array."""
    return F.filter(word_pieces(text), lambda w: is_token(w, stop_words))


def deleted_char_count(text: Column | str) -> Column:
    """Number of code points normalisation deletes from a text."""
    return F.length(F.regexp_replace(col_of(text), KEPT_CHAR_RE, ""))


def clean_reply_lines(reply: Column | str) -> Column:
    """A model reply as summary lines: drop every '*', strip the whole text, split on newline.

    Inner blank lines, indentation and other bullet characters stay; a
    reply of ``'***'`` gives ``['']``.
    """
    no_stars = F.regexp_replace(col_of(reply), "\\*", "")
    return F.split(strip_ws(no_stars), "\n", -1)


def text_units(text: Column | str) -> Column:
    """Lower-cased words with every punctuation mark and emoji as a token of its own.

    Unlike the keyword tokens nothing is deleted, so "!!", "👍" and the
    negators stay available as features of a text classifier.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(col_of(text), F.lit(""))), "([^\\p{L}\\p{N}\\s])", " $1 ")
    return F.filter(F.split(F.regexp_replace(spaced, "(?U)\\s+", " "), " "), lambda w: w != "")

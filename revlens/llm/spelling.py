"""Spelling variants: frequent words and the rare words one letter away from them.

Words at one edit have letter counts at a squared distance of at most two. Matrix products of blocks
of letter counts give all those distances; only the pairs that pass are compared letter by letter.

Blocks keep the products small. A word's block says how often letters of each of ``GROUPS`` and all
others occur in it, and with that its length. One edit changes this by at most one letter in and one
letter out, so a word meets its own block and those next to it, each pair of blocks on one side only.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored
from revlens.session import ship_package

RUN = "[A-Za-z\\u00C0-\\u00FF]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = ("el", "an", "ist", "hor")  # about a fifth of all letters each, as are the others
BASE = 64
LETTERS = 32  # columns of the letter counts: a to z, all others share the last six
CELLS = 1 << 22  # entries of one matrix product


def block_steps() -> list[int]:
    """By how much one edit can raise a block's number; the other half of all edits lower it as much."""
    one = [BASE ** k for k in range(len(GROUPS) + 1)]
    return one + [b - a for a, b in combinations(one, 2)]


def block(word: Column) -> Column:
    """The number of a word's block: its letter counts by group as digits.

    Counts of ``BASE`` and more run over into the next digit. Blocks can then coincide, which costs
    time but changes no result.
    """
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    number = F.length(word).cast("long") * BASE ** len(GROUPS)
    for k, count in enumerate(counts):
        number = number + count * F.lit(BASE ** k - BASE ** len(GROUPS))
    return number


def word_counts(documents: DataFrame, shortest: int, id_col: str, text_col: str, slip: int | None) -> DataFrame:
    """``(word, n)`` for all runs of letters with A-Z in lower case, ``shortest`` code points or more."""
    runs = documents.select(F.col(id_col).cast("string").alias("id"), F.explode(
        F.regexp_extract_all(text_col, F.lit(f"{RUN}{{{shortest},}}"), F.lit(0))).alias("run"))
    words = runs.select("id", F.translate("run", UPPER, LOWER).alias("word"))
    if slip:
        drawn = F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), "word").cast("binary"))
        at = (F.col("drawn") % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.withColumn("drawn", drawn).select(F.when(F.col("drawn") % slip == 0, cut).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))


def _counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of code points; zeros pad."""
    letter = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 6)
    row = np.arange(len(codes))[:, None] * LETTERS
    return np.bincount((row + letter)[codes > 0], minlength=len(codes) * LETTERS).reshape(-1, LETTERS)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one inserted, deleted or replaced code point.

    Rows are padded with zeros, by one at least, and the two of a pair differ.
    """
    longer = (a > 0).sum(axis=1) > (b > 0).sum(axis=1)
    a, b = np.where(longer[:, None], b, a), np.where(longer[:, None], a, b)
    differ = a != b
    place = np.arange(a.shape[1] - 1)
    inserted = ~((a[:, :-1] != b[:, 1:]) & (place >= differ.argmax(axis=1)[:, None])).any(axis=1)
    same_length = (a > 0).sum(axis=1) == (b > 0).sum(axis=1)
    return np.where(same_length, differ.sum(axis=1) == 1, inserted)


def _near_pairs(codes: np.ndarray, own: np.ndarray, among_own: bool):
    """Index arrays (i, j) of pairs at one edit: own words with guests and, if asked, with each other once."""
    order = np.argsort(~own, kind="stable")
    mine = int(own.sum())
    codes = codes[order]
    counts = _counts(codes)
    norm = (counts * counts).sum(axis=1)
    kind = np.float32 if norm.max() < 1 << 22 else np.float64  # exact either way
    ones = np.ones(len(codes))
    left = np.column_stack([-2 * counts[:mine], norm[:mine], ones[:mine]]).astype(kind)
    right = np.column_stack([counts, ones, norm]).astype(kind).T
    step = max(1, CELLS // len(codes))
    for at in range(0, mine, step):
        start = at if among_own else mine
        i, j = np.nonzero(left[at:at + step] @ right[:, start:] <= 2)
        i, j = i + at, j + start
        once = i < j
        i, j = i[once], j[once]
        size = max(1, CELLS // codes.shape[1])
        for k in range(0, len(i), size):
            a, b = i[k:k + size], j[k:k + size]
            near = one_edit(codes[a], codes[b])
            if near.any():
                yield order[a[near]], order[b[near]]


def _best_near(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of one block and its guests: how many are near, and the most frequent of those."""
    words = rows["word"].to_numpy(dtype="U")
    width = words.dtype.itemsize // 4
    codes = np.zeros((len(words), width + 1), dtype=np.int32)
    codes[:, :width] = words.view(np.int32).reshape(len(words), width)
    n = rows["n"].to_numpy()
    nothing = np.zeros(0, dtype=np.int64)
    i, j = (np.concatenate(side) for side in zip((nothing, nothing), *_near_pairs(codes, rows["own"].to_numpy(), rows["table"].iloc[0] == 0)))
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.lexsort((words[j], -n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    return pd.DataFrame({"word": pd.Series(words[i[first]], dtype=object), "n_near": np.diff(first, append=len(i)),
                         "near_n": n[j[first]], "near": pd.Series(words[j[first]], dtype=object)})


def near_words(words: DataFrame, task_letters: int = 400_000) -> DataFrame:
    """``(word, n_near, near, near_n)``: for words with near ones, their number and the most frequent.

    ``words``: ``(word, n)``, each word once. Ties go to the word that is first in code-point order.
    A task holds about ``task_letters`` letters of a block and four times as many of its neighbours'
    words; larger blocks are divided and their parts meet one another.
    """
    ship_package(words.sparkSession)
    named = words.select("word", "n", block(F.col("word")).alias("to"))
    steps = F.array(*[F.lit(s).cast("long") for s in block_steps()])
    letters = named.groupBy("to").agg(F.sum(F.length("word")).alias("own"))
    guests = letters.select(F.explode(F.transform(steps, lambda s: F.col("to") + s)).alias("to"), F.lit(0).alias("own"), F.col("own").alias("guests"))
    blocks = stored(letters.select("to", "own", F.lit(0).alias("guests")).union(guests).groupBy("to")
                    .agg(F.sum("own").alias("own"), F.sum("guests").alias("guests")).where("own > 0")
                    .select("to", F.ceil(F.col("own") / task_letters).cast("int").alias("parts"),
                            F.ceil((F.col("own") + F.col("guests")) / (4 * task_letters)).cast("int").alias("tables")), "blocks")

    def seat(part: Column, table: Column, own: bool) -> Column:
        return F.struct(part.cast("int").alias("part"), table.cast("int").alias("table"), F.lit(own).alias("own"))

    # Own words sit at every table of their part, and meet each other at the first. As guests they sit
    # at one table of each later part.
    # Blocks without words of their own receive no guests.
    drawn = F.xxhash64("word")
    part, table = F.pmod(drawn, "parts"), F.pmod(F.shiftright(drawn, 32), "tables")
    parts, tables = F.sequence(F.lit(0), F.col("parts") - 1), F.sequence(F.lit(0), F.col("tables") - 1)
    at_home = F.concat(F.transform(tables, lambda t: seat(part, t, True)),
                       F.transform(F.filter(parts, lambda p: p > part), lambda p: seat(p, table, False)))
    seats = F.when(F.col("step") == 0, at_home).otherwise(F.transform(parts, lambda p: seat(p, table, False)))
    seated = (named.withColumn("step", F.explode(F.concat(F.array(F.lit(0).cast("long")), steps)))
              .withColumn("to", F.col("to") + F.col("step")).join(blocks, "to")
              .select("word", "n", "to", F.explode(seats).alias("s")).select("word", "n", "to", "s.*"))
    found = seated.groupBy("to", "part", "table").applyInPandas(_best_near, "word string, n_near long, near_n long, near string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")))


def spelling_variants(documents: DataFrame, shortest: int = 7, at_least: int = 2, times: int = 10,
                      id_col: str = "doc_id", text_col: str = "text", slip: int | None = None) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``shortest`` letters and ``at_least`` occurrences.

    Words are runs of Latin letters with A-Z in lower case. ``form`` is the most frequent word at one
    edit if it occurs ``times`` as often, else null; ``root`` is where following forms ends.
    ``n_near`` counts all words at one edit. A null text has no words; a table without words gives no
    rows. With ``slip``, about one occurrence in so many first loses a letter, drawn by a hash of
    the document's id and the word (a null id counts as empty), which makes misspellings to find.
    """
    words = stored(word_counts(documents, shortest, id_col, text_col, slip).where(F.col("n") >= at_least), "words")
    form = F.col("near_n") >= times * F.col("n")
    rows = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(form, F.col("near")).alias("form"), F.when(form, F.col("near_n")).alias("form_n")), "variants")
    # A form is several times as frequent as its word, so chains are short; each round doubles the steps.
    step = stored(rows.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    for _ in range(ceil(np.log2(64 / np.log2(times)))):
        on = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return rows.join(step, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Spelling variants against a brute-force comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from revlens.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(rows, slip=None):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if slip and drawn % slip == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            counts[word] += len(word) >= 7
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((v for v in words if _one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] for w in words if near[w] and words[near[w][0]] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def _texts(n=60):
    """Made-up words with many neighbours: a few stems, each with letters dropped, doubled or changed."""
    draw = random.Random(3)
    stems = ["beautiful", "Éclairage", "straßenbahn", "Recommend", "abcdefg", "aaaaaaaa"]
    texts = []
    for _ in range(n):
        words = []
        for stem in draw.choices(stems, k=40):
            at = draw.randrange(len(stem))
            words.append(draw.choice([stem] * 12 + [stem[:at] + stem[at + 1:], stem[:at] + "x" + stem[at:], stem[:at] + "é" + stem[at + 1:]]))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("slip", [None, 5])
def test_all_pairs_are_found(spark, documents, slip):
    texts = [*_texts(), None, "", "short words only", "q" * 5000 + " " + "q" * 5001, "q" * 5000 + " " + "q" * 5001]
    ids = [*range(len(texts) - 1), None]
    got = spelling.spelling_variants(documents(texts, ids), slip=slip).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(_brute_force(zip(ids, texts), slip), key=str)


def test_divided_blocks_give_the_same_pairs(spark):
    draw = random.Random(4)
    words = sorted({"".join(draw.choices("abc", k=draw.choice([7, 8]))) for _ in range(600)})
    frame = spark.createDataFrame([(w, i % 7 + 2) for i, w in enumerate(words)], "word string, n long")
    whole = sorted(map(tuple, spelling.near_words(frame).collect()))
    assert sorted(map(tuple, spelling.near_words(frame, task_letters=150).collect())) == whole
    assert {r[0]: r[1] for r in whole} == {w: c for w in words if (c := sum(_one_edit(w, v) for v in words))}


def test_forms_are_followed_to_the_last(spark, documents):
    text = " ".join(["letters"] * 2 + ["lettersx"] * 20 + ["lettersxy"] * 200 + ["lettersxyz"] * 2000)
    found = {r.word: (r.form, r.root) for r in spelling.spelling_variants(documents([text])).collect()}
    assert found["letters"] == ("lettersx", "lettersxyz") and found["lettersxyz"] == (None, "lettersxyz")


def test_no_words(documents):
    assert spelling.spelling_variants(documents([])).count() == 0
    assert spelling.spelling_variants(documents([None, "a b c"])).count() == 0

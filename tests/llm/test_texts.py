"""Sharding, repeated lines, benchmark leaks, quality, encoding and page text on small built tables."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from revlens.llm import decontamination, html_text, line_dedup, quality, sentencepiece_codec, sharding


def prose(rng, words):
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(words))


def test_shards_are_even_and_gapless(documents):
    rng = np.random.default_rng(3)
    texts = [None, "", "é" * 10, *(prose(rng, int(n)) for n in rng.integers(1, 60, 3000))] + ["a common text of some length"] * 900
    rows = sharding.assign_shards(documents(texts)).collect()
    size = defaultdict(int)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert len(rows) == len(texts) and set(size) == set(range(16))
    assert max(size.values()) <= 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, homes.values())) == 1


def test_a_text_heavier_than_a_shard_is_split(documents):
    size = Counter()
    for r in sharding.assign_shards(documents(["the same text"] * 2000 + [f"text {i}" for i in range(2000)])).collect():
        size[r["shard"]] += r["size"]
    assert max(size.values()) <= 1.05 * min(size.values())
    assert sharding.assign_shards(documents([])).count() == 0


def repeated(texts, min_words):
    """Lines in a run of ``min_words`` words that occurred before, by looking at every run."""
    seen, cut = set(), defaultdict(set)
    for doc, text in enumerate(texts):
        lines = text.split("\n") if text is not None else []
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += lines[b].count(" ") + 1
                if words >= min_words:
                    run = tuple(lines[a:b + 1])
                    if run in seen:
                        cut[doc].update(range(a, b + 1))
                    seen.add(run)
    return cut


def test_repeated_lines_match_every_run(documents):
    rng = np.random.default_rng(4)
    pool = [prose(rng, int(n)) for n in rng.integers(1, 9, 12)] + [""]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 25), p=[0.3, *[0.7 / 12] * 12])) for _ in range(60)]
    texts += [texts[0], texts[0] + "\nend", None, "", "\n" * 40, "\n" * 60]
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(documents(texts), min_words=12).collect()}
    cut = repeated(texts, 12)
    for doc, text in enumerate(texts):
        left = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in cut[doc])
        assert (out[doc]["text"], out[doc]["removed_lines"]) == (left, len(cut[doc])), doc
    assert line_dedup.remove_repeated_lines(documents([])).count() == 0


def test_an_earlier_count_of_removed_lines_is_replaced(documents):
    text = " ".join(["word"] * 80)
    once = line_dedup.remove_repeated_lines(documents([text, text + "\nend"]))
    again = line_dedup.remove_repeated_lines(once).orderBy("doc_id").select("text", "removed_lines").collect()
    assert [tuple(r) for r in again] == [(text, 0), ("end", 0)]


def test_a_repeated_row_keeps_its_text(documents):
    text = " ".join(["word"] * 80)
    out = line_dedup.remove_repeated_lines(documents([text, text, text], ids=[4, 4, 9])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in out) == [(4, text), (4, text), (9, "")]


def test_benchmark_leaks_match_exact_containment(spark, documents):
    rng = np.random.default_rng(6)
    items = [prose(rng, int(n)) for n in (3, 5, 6, 20, 40, 70, 33)] + ["", None, "..!"]
    texts = [prose(rng, 400) for _ in range(40)] + [None, "", "a"]
    for k in range(40):
        words = items[k % 7].split(" ")
        for _ in range(k % 4):
            words[rng.integers(len(words))] = "changed"
        texts[k] = texts[k] + "\n" + ("  ".join(words)).upper() + ". " + texts[k][:200]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def grams(text, n):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    want = {}
    for i, item in enumerate(items):
        n = min(5, len([w for w in re.split(r"[\W_]+", item or "") if w]))
        for d, text in enumerate(texts) if n else ():
            share = len(grams(item, n) & grams(text, n)) / len(grams(item, n))
            if share >= 0.8:
                want[d, i] = round(share, 9)
    got = decontamination.contaminated(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in got} == want and len(got) == len(want) > 15
    assert decontamination.contaminated(documents(texts), benchmark.where("false")).count() == 0
    assert decontamination.contaminated(documents([]), benchmark).count() == 0


def test_quality_on_held_out_labels(spark, sf001):
    scored = quality.score_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = [(r["keep"], r["quality"]) for r in scored.join(labels, "doc_id").collect()]
    kept = np.mean([k for k, q in rows if q == 1])
    dropped = np.mean([not k for k, q in rows if q == 0])
    print(kept, dropped)
    assert kept > 0.95 and dropped > 0.8


def test_insulting_documents_are_dropped_and_clean_ones_kept(spark, sf001):
    scored = quality.score_quality(spark.read.parquet(f"{sf001}/documents.parquet"), reject_insults=True)
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1"), "doc_id").collect()
    assert np.mean([r["keep"] for r in rows if r["toxic"] == 0]) > 0.95
    assert np.mean([not r["keep"] for r in rows if r["toxic"] == 1]) > 0.7


def test_harsh_words_need_company():
    # Made-up sentences.
    told = ["The clown at the circus met another clown.", "You are a stupid, worthless man.", "Du bist ein Trottel, sagte er.", "All is well with us here."]
    assert [quality.votes(t)[-1] for t in told] == [1, -1, -1, 1]


def test_quality_of_odd_tables(documents):
    rows = quality.score_quality(documents([None, "", "  ", "A plain sentence of words."])).collect()
    assert [r["keep"] for r in sorted(rows, key=lambda r: r["doc_id"])][:3] == [False] * 3 and len(rows) == 4
    assert quality.score_quality(documents([])).count() == 0


MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  two  spaces ", "a\tb\n\nc", "日本 🙂 é", "<s> </s> <unk> <0x41>", "plain words, twice: plain words", "x" * 20_000]


def test_encoding_agrees_with_the_sentencepiece_library(spark, documents):
    model = sentencepiece_codec.read_model(spark, MODEL)
    rows = sentencepiece_codec.encode(documents(TEXTS), model)
    assert all(r["round_trip"] and r["parity"] for r in rows.collect())
    back = {r["doc_id"]: r["text"] for r in sentencepiece_codec.decode(rows, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    assert sentencepiece_codec.encode(documents([]), model).count() == 0


def test_a_text_with_other_ids_than_the_library_is_flagged():
    from sentencepiece import SentencePieceProcessor

    class Other(SentencePieceProcessor):
        """Gives other ids for texts with the word ``odd``."""

        def encode(self, given, **options):
            ids = super().encode(given, **options)
            return [i + [5] * ("odd" in t) for i, t in zip(ids, given)] if isinstance(given, list) else ids + [5] * ("odd" in given)

    codec = sentencepiece_codec.Codec(open(MODEL, "rb").read(), Other(model_file=MODEL))
    texts = ["an odd text", "a text", "a text ", "", *(f"text {i}" for i in range(50)), "odd"]
    ids, _ = codec.encode(texts)
    assert [codec.agrees(t, i) for t, i in zip(texts, ids)] == ["odd" not in t for t in texts]


def test_unigram_models_agree_too():
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from sentencepiece import SentencePieceProcessor

    proto = pb.ModelProto()
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)],
              ("▁", -2.5, 1), ("▁the", -3, 1), ("th", -4, 1), ("e", -3.5, 1), ("t", -5, 1), ("h", -5.5, 1), ("▁t", -4.5, 1), ("he", -3.9, 1)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name = "identity"
    data = proto.SerializeToString()
    texts = ["the the", " thethe  t h é", "the", ""]
    ids, back = sentencepiece_codec.Codec(data).encode(texts)
    reference = SentencePieceProcessor(model_proto=data)
    assert [i.tolist() for i in ids] == reference.encode(texts)
    assert back == [reference.decode(i) for i in reference.encode(texts)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a>Home</a><li>News</ul></nav>
<div class="ad">Buy this, now. It is a very long advert, with stops.</div>{}<footer>&copy; x</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE.format("<article><h1>A &amp; B</h1><p><b>Bold<br>next  line<p>Two&nbsp;x &lt;i&gt;<aside>no</aside></article>"), "A & B\nBold next line\nTwo x <i>"),
    (PAGE.format("<div><div id=story><h2>Head</h2><p>A long sentence, with words.</p><p>Short.</p><p>Another long sentence, see?</p></div>"
                 "<div class='comments'><p>A reader, who says a lot of things, here.</p></div></div>"), "Head\nA long sentence, with words.\nShort.\nAnother long sentence, see?"),
    ("<article><p>cut off &amp", "cut off &"), ("<article>open <a href='x", "open"), ("", ""), (None, ""), ("<nav>only</nav>", ""), ("plain text", "plain text"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LINE = "A long sentence, with words, that tells a part of the story. It ends here."
STORY = f"<h2>Head</h2><p>{LINE}</p><p>Short.</p><p>{LINE}</p>"
STORY_TEXT = f"Head\n{LINE}\nShort.\n{LINE}"


@pytest.mark.parametrize("html, text", [
    (f"<nav><a>Home</a></nav><article>{STORY}</article><article><div><p>{LINE}</p></div></article>", f"{STORY_TEXT}\n{LINE}"),
    (f"<main>{STORY}<article><p>A teaser, short.</p></article></main>", f"{STORY_TEXT}\nA teaser, short."),
    (f"<article><p>A teaser, short.</p></article><div>{STORY}</div>", f"A teaser, short.\n{STORY_TEXT}"),
])
def test_every_part_with_content_is_kept(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("opening, closing", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='overflow-hidden'>", "</div>"),
    ("<div class='elementor-widget'>", "</div>"), ("<form>", "</form>"),
])
def test_a_wrapper_named_as_something_else_keeps_its_story(opening, closing):
    beside = "<nav><a>Home</a></nav><div class=sidebar><p>Other things, here.</p></div>"
    assert html_text.main_text(f"{opening}{beside}{STORY}{closing}<footer>&copy; x, y.</footer>") == STORY_TEXT


def test_page_columns_pass_through(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é x</p>", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, "u", "é x", 3), (None, None, "", 0)]


def test_comments_notices_and_formulas():
    comment = "<article class='comment'><p>Nice one, thanks a lot for this.</p></article>"
    notice = f"<div class='cookie notice'><p>{'We use cookies, and more of them. ' * 20}</p><p>Accept, or leave.</p></div>"
    formula = "<p>Since <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, we are done.</p>"
    assert html_text.main_text(f"<article>{STORY}</article>{comment}") == STORY_TEXT
    assert html_text.main_text(f"{notice}<article><p>Short news, that is all.</p></article>") == "Short news, that is all."
    assert html_text.main_text(f"<article>{STORY}{formula}</article>") == f"{STORY_TEXT}\nSince x=2, we are done."


def test_deep_and_broken_pages_take_no_long():
    started = time.process_time()
    assert html_text.main_text("<div>" * 20_000 + "A story, told well." + "</div>" * 20_000) == "A story, told well."
    assert html_text.main_text("A story, told well. " + "<a" * 100_000) == "A story, told well."
    assert time.process_time() - started < 5


def test_a_table_without_pages(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

"""Personal data in texts: validated patterns, and identifiers found by the words around them.

Four patterns with their checks (email, ip, card, phone) give the seeds. The words before seeds
are lexical context patterns. Whatever else looks at all like an identifier is a candidate, such as
a local number in brackets or an address with its @ spelled out. Contexts and candidates form a
graph: a context is as reliable for a kind as the share of its instances believed to be of that
kind, and a candidate is believed as far as its contexts are reliable. After a few rounds,
candidates in reliable contexts are reported as well, as the kind that their contexts introduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.spans import Rule, content_key, match_spans, span_list
from revlens.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


# Possessive repeats and the look-behinds keep the time linear in long runs of one character
# class and change no match.
RULES = [
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v, _: F.lit(True)),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v, _: v.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v, _: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v))),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, _: F.length(_digits(v)).between(10, 15)),
]


# Anything that might identify somebody: an address around an @ or (at), groups of hex digits
# between colons, or a number of five digits or more, however it is written.
_CANDIDATE = Rule("candidate", "|".join([
    r"(?<![\p{L}\p{N}._%+'-])[\p{L}\p{N}._%+'-]++\x20?(?:@|[(\[]at[)\]])\x20?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    r"(?<![\p{L}\p{N}:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
    r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9])++",
]), lambda v, _: F.lit(False))
_SPELLED = r"[0-9@]|[(\[]at[)\]]"


def _free_candidates(spans: DataFrame) -> DataFrame:
    """Candidates that touch no seed, with an ``instance`` that names their value."""
    taken = stored(spans.where("accepted").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("taken")), "taken-places")
    touched = F.exists("taken", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    number = ~F.col("value").rlike(r"[@:]|[(\[]at[)\]]")
    return (spans.where((F.col("kind") == _CANDIDATE.kind) & (~number | (F.length(_digits(F.col("value"))) >= 5)))
            .join(taken, "key", "left").where(~F.coalesce(touched, F.lit(False)))
            .select("key", "start", "end", "before", F.sha2("value", 256).alias("instance")))


def _contexts(found: DataFrame, *columns: str) -> DataFrame:
    """Each value once with every context it stands in: the last word before it, and the last two."""
    before = F.lower(F.rtrim(F.col("before")))
    contexts = F.array(F.regexp_extract(before, r"(\S+)$", 1), F.regexp_extract(before, r"(\S+\s+\S+)$", 1))
    return found.select("instance", *columns, F.explode(contexts).alias("context")).where("context != ''").distinct()


def _discover(spans: DataFrame, rounds: int, min_support: int, min_trust: float) -> DataFrame:
    """Candidate spans in reliable contexts, as ``(key, kind, start, end)``."""
    loose = stored(_free_candidates(spans), "candidates")
    unsure = stored(_contexts(loose), "candidate-contexts")
    seeds = _contexts(spans.where("accepted").withColumn("instance", F.sha2("value", 256)), "kind")
    sure = seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"))
    # A context's size counts the instances of every kind, so that one which introduces anything is never reliable.
    size = sure.select("context", F.col("seeds").alias("n")).union(unsure.groupBy("context").count()).groupBy("context").agg(F.sum("n").alias("n"))
    frames = stored(sure.where(F.col("seeds") >= min_support).join(size, "context"), "contexts")
    believed = frames.select("context", "kind", F.lit(0.0).alias("more"))
    for _ in range(rounds):
        reliable = stored(frames.join(believed, ["context", "kind"], "left").select(
            "context", "kind", ((F.col("seeds") + F.coalesce("more", F.lit(0.0))) / (F.col("n") + 1)).alias("reliability")), "reliable")
        trust = stored(unsure.join(reliable, "context").groupBy("instance", "kind").agg(F.avg("reliability").alias("trust")), "trust")
        believed = unsure.join(trust, "instance").groupBy("context", "kind").agg(F.sum("trust").alias("more"))
    known = stored(trust.where(F.col("trust") >= min_trust).groupBy("instance")
                   .agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind")), "known")
    return loose.join(known, "instance").select("key", "kind", "start", "end")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       min_support: int = 5, min_trust: float = 0.6) -> DataFrame:
    """``(id, base, spans)`` for every document: arrays of ``{start, rank, end, kind}``, sorted.

    ``base`` holds the checked matches; ``spans`` adds the identifiers found by context. Both are
    empty where nothing is found and for null or empty texts. Equal texts get equal results, except
    that nothing depends on the id, which may be null or repeated. ``min_support`` is the number of
    distinct seeds a context needs, ``min_trust`` the belief a candidate needs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.select(F.col(id_col), content_key(text).alias("key"), text.alias("text"))
    # Every pattern needs a digit, an @ or an (at), so other texts cannot hold a match.
    spans = stored(match_spans(keyed.where(F.col("text").rlike(_SPELLED)).select("key", "text"), [*RULES, _CANDIDATE], 80), "personal-spans")
    base = spans.where("accepted").select("key", "kind", "start", "end", F.lit(True).alias("base"))
    more = _discover(spans, rounds, min_support, min_trust).withColumn("base", F.lit(False))
    # Stored, so that Spark can split the join at a text that many documents share.
    found = stored(base.unionByName(more).groupBy("key").agg(
        span_list(KINDS, F.col("base")).alias("base"), span_list(KINDS).alias("spans")), "found-spans")
    none = F.array().cast(found.schema["spans"].dataType)
    return (keyed.select(id_col, "key").join(found, "key", "left")
            .select(id_col, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")))


def redact(text, spans):
    """The text column with each span replaced by its kind in brackets; overlaps count once."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
                     F.lit("["), s["kind"], F.lit("]")).alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))


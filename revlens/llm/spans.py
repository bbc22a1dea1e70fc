"""Positions of regular-expression matches, with DataFrame functions only.

Spark returns matched strings but not their places. Splitting a text at the same pattern gives the
gaps between matches, and the running sum of gap and match lengths gives each match's place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of span: matches of ``pattern`` that also meet ``accept``.

    ``accept`` takes the columns of the match and of its group ``group``. Matches run left to
    right without overlap; one that is not accepted still uses up its characters.
    """

    kind: str
    pattern: str
    accept: callable
    group: int = 0
    version: int = 1


def content_key(text: Column) -> Column:
    return F.sha2(text, 256)


def match_spans(texts: DataFrame, rules: list[Rule], context_chars: int = 0, due: Column | None = None) -> DataFrame:
    """``(key, kind, start, end, value, accepted[, before])`` for every match in ``(key, text)``.

    Places count code points, ``end`` is exclusive. Rows with an equal key must have equal texts
    and count once. ``before`` holds up to ``context_chars`` characters that precede the match,
    back to the previous match of the kind. ``due`` names the kinds to look for in each text, by
    default all; other patterns are not tried on it.
    """
    text = F.col("text")

    def matches(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        before = (lambda gap: F.right(gap, F.lit(context_chars))) if context_chars else (lambda gap: F.lit(""))
        pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                             F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                             F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
        found = F.transform(F.filter(pairs, lambda m: m["value"].isNotNull()), lambda m: F.struct(
            F.lit(rule.kind).alias("kind"), F.length(m["gap"]).alias("gap"), m["value"].alias("value"),
            m["part"].alias("part"), before(m["gap"]).alias("before")))
        return found if due is None else F.when(F.array_contains(due, rule.kind), found)

    # One array a kind keeps the order of matches; equal texts are reduced to one before the sums.
    found = (texts.select("key", F.explode(F.array(*[matches(r) for r in rules])).alias("found"))
             .where(F.size("found") > 0)
             .groupBy("key", F.col("found")[0]["kind"].alias("kind")).agg(F.first("found").alias("found"))
             .select("key", "kind", F.posexplode("found").alias("nth", "m")))
    so_far = Window.partitionBy("key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(so_far)
    accepted = F.lit(False)
    for rule in rules:
        accepted = F.when(F.col("kind") == rule.kind, rule.accept(F.col("m.value"), F.col("m.part"))).otherwise(accepted)
    columns = ["key", "kind", (end - F.length("m.value")).alias("start"), end.alias("end"),
               F.col("m.value").alias("value"), F.coalesce(accepted, F.lit(False)).alias("accepted")]
    return found.select(*columns, *([F.col("m.before").alias("before")] if context_chars else []))


def span_list(kinds: list[str], only: Column | None = None) -> Column:
    """Aggregate rows of spans into a sorted array: by start, then by the order of ``kinds``."""
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    item = F.struct("start", rank.alias("rank"), "end", "kind")
    return F.array_sort(F.collect_list(item if only is None else F.when(only, item)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts a kind, a hash of the base spans and the list of all spans, one row a document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in kinds], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))

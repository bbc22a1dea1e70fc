"""Reviews from raw review files that break off or turn invalid: every element before the first fault.

One pass over a body's tokens finds where its elements begin and end. The pass knows brackets,
commas and strings only. Each piece that it cuts out must then be a strict JSON object, and the
first that is not ends the reading, so the pieces are those that a strict reader would complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.strict_json import STRICT_JSON, is_json
from revlens.sources.review_json import ELEMENT, INVALID_JSON, with_body_check

# A whole string, white space, one bracket or comma, a run of anything else, or a quote that opens a
# string without an end.
TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|[ \t\n\r]++|[\[\]{},]|[^"\[\]{}, \t\n\r]++|"'

# What the pass waits for outside of elements.
ARRAY, FIRST, COMMA, NEXT, NOTHING = range(5)


def element_ends(tokens: Column) -> Column:
    """The places, from 1 on, of the tokens that end the array's elements before the first fault.

    What stands inside an element is not checked, and an element without an end is left out.
    """
    start = F.struct(F.lit(0).alias("nth"), F.lit(0).alias("depth"), F.lit(ARRAY).alias("want"),
                     F.array().cast("array<int>").alias("ends"))

    def step(state: Column, token: Column) -> Column:
        nth, depth, want, ends = (state[name] for name in ("nth", "depth", "want", "ends"))

        def then(depth=depth, want=want, ends=ends) -> Column:
            values = {"nth": nth + 1, "depth": depth, "want": want, "ends": ends}
            return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in values.items()])

        return (F.when((want == NOTHING) | token.rlike("^[ \t\n\r]"), then())
                .when((depth == 1) & token.isin("}", "]"), then(depth=0, want=COMMA, ends=F.array_append(ends, nth + 1)))
                .when(depth > 0, then(depth=depth + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)))
                .when(want.isin(FIRST, NEXT) & (token == "{"), then(depth=1))
                .when((want == ARRAY) & (token == "["), then(want=FIRST))
                .when((want == COMMA) & (token == ","), then(want=NEXT))
                .otherwise(then(want=NOTHING)))

    return F.aggregate(tokens, start, step, lambda state: state["ends"])


def salvaged_elements(files: DataFrame) -> DataFrame:
    """``(file_id, object_key, review_seq, star_rating, review_text)`` of every version that is no valid JSON."""
    broken = with_body_check(files).where(F.col("problem") == INVALID_JSON)
    tokens = broken.select("file_id", "object_key", F.regexp_extract_all("body", F.lit(TOKEN), F.lit(0)).alias("tokens"))
    cut = tokens.withColumn("ends", element_ends(F.col("tokens")))

    def piece(end: Column, nth: Column) -> Column:
        before = F.when(nth > 0, F.get("ends", nth - 1)).otherwise(0)
        return F.regexp_replace(F.array_join(F.slice("tokens", before + 1, end - before), ""), "^[^{]+", "")

    pieces = cut.select("file_id", "object_key", F.posexplode(F.transform("ends", piece)).alias("review_seq", "piece"))
    fault = F.min(F.when(~is_json("piece"), F.col("review_seq"))).over(Window.partitionBy("file_id"))
    return (pieces.withColumn("fault", fault).where("fault is null or review_seq < fault")
            .withColumn("element", F.from_json("piece", ELEMENT, STRICT_JSON))
            .select("file_id", "object_key", "review_seq", "element.star_rating", "element.review_text"))

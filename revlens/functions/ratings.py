"""Rating and sentiment expressions.

All are native Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import strip_ws

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL)


def rating_int(raw: Column | str) -> Column:
    """A raw rating string as an int: trimmed, read as a decimal, truncated toward zero.

    ``'4.7'`` -> 4, ``' 5'`` -> 5, ``'10'`` -> 10; null for null, ``''``,
    ``'x'`` or ``'five'``. The fraction is cut off as text, since a cast
    would round a long one up. Going through decimal (not double) keeps
    ``NaN`` and ``Infinity`` out, and ``try_cast`` keeps ANSI mode from throwing.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    whole = F.regexp_replace(strip_ws(raw), r"^([+-]?)\.(?=[0-9])", "$10.")
    whole = F.regexp_replace(whole, r"^([+-]?[0-9]+)\.[0-9]*$", "$1")
    return whole.try_cast("decimal(38,6)").try_cast("int")


def sentiment_of(rating: Column | str) -> Column:
    """Rating > 3 is positive, = 3 neutral, anything else (null too) negative."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(rating > 3, F.lit(POSITIVE))
            .when(rating == 3, F.lit(NEUTRAL))
            .otherwise(F.lit(NEGATIVE)))


def star_from_label(label: Column | str) -> Column:
    """First maximal run of ASCII digits of a rating label, as an int.

    ``'bintang 5'`` -> 5, ``'bintang 4.5'`` -> 4; null when the label is
    null, empty or has no ASCII digit.
    """
    label = F.col(label) if isinstance(label, str) else label
    digits = F.regexp_extract(label, "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("decimal(38,0)").try_cast("int"))

"""Strict JSON: whether a text is exactly one JSON value, and the parser options for it.

Spark's reader accepts more than JSON by default and ignores what follows a value. Here the text is
set between an opening bracket and an end mark. Only if it is one complete value does the whole
parse to exactly two elements, the mark being the last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import col_of

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}
_END = "end of text"


def is_json(text: Column | str) -> Column:
    """True for a text that is one JSON value with nothing after it; false for null."""
    marked = F.concat(F.lit("["), col_of(text), F.lit(f', "{_END}"]'))
    values = F.from_json(marked, "array<string>", STRICT_JSON)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == _END), F.lit(False))

"""Product names, storage keys and object-key decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import col_of

RAW_PREFIX = "raw-reviews/"
SUMMARY_PREFIX = "summaries/"
URI_SCHEME = "s3://"
FALLBACK_PRODUCT_PREFIX = "unknown-product-"

# Base name minus its last extension; the part before the last '.' must
# hold a character other than '.', so '.hidden' keeps its name.
_STEM_RE = "(?s)^(.*[^.].*)\\.[^.]*$"


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path or key."""
    return F.substring_index(col_of(path), "/", -1)


def product_from_path(path: Column | str) -> Column:
    """Product of a raw file key: ``'r/a.b.json'`` -> ``'a.b'``, ``'r/.hidden'`` -> ``'.hidden'``."""
    return F.regexp_replace(base_name(path), _STEM_RE, "$1")


def utc_format(ts: Column | str, fmt: str, session_tz: str) -> Column:
    """Format a timestamp as UTC wall-clock time, whatever the session time zone."""
    ts = col_of(ts)
    if session_tz.upper() not in ("UTC", "Z", "ETC/UTC", "GMT", "+00:00"):
        ts = F.to_utc_timestamp(ts, session_tz)
    return F.date_format(ts, fmt)


def product_from_url(url: Column | str, as_of: Column | str, session_tz: str) -> Column:
    """Product segment of a review URL: the second-last '/' piece after trimming slashes.

    A URL without an inner slash gets ``unknown-product-<yyyyMMddHHmmss>``
    from ``as_of`` in UTC. The URL is treated as plain text.
    """
    pieces = F.split(F.btrim(col_of(url), F.lit("/")), "/", -1)
    fallback = F.concat(F.lit(FALLBACK_PRODUCT_PREFIX), utc_format(as_of, "yyyyMMddHHmmss", session_tz))
    return F.when(F.size(pieces) >= 2, F.element_at(pieces, -2)).otherwise(fallback)


def raw_key(product: Column | str) -> Column:
    return F.concat(F.lit(RAW_PREFIX), col_of(product), F.lit(".json"))


def summary_key(product: Column | str) -> Column:
    return F.concat(F.lit(SUMMARY_PREFIX), col_of(product), F.lit(".json"))


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    return F.concat(F.lit(URI_SCHEME), col_of(bucket), F.lit("/"), col_of(key))


def bucket_of_uri(uri: Column | str) -> Column:
    """Third '/'-separated field of a URI (the bucket of ``s3://bucket/key``)."""
    return F.split_part(col_of(uri), F.lit("/"), F.lit(3))


def form_decode(key: Column | str) -> Column:
    """Form-decode an object key: '+' -> space, '%XX' -> byte, bytes read as UTF-8.

    A '%' not followed by two hex digits stays as it is (it is escaped to
    '%25' first, so the decoder never fails); invalid UTF-8 becomes U+FFFD.
    """
    escaped = F.regexp_replace(col_of(key), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)

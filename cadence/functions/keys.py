"""Hashed surrogate keys, the keying used by every dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a key, so that NULL never collides
# with a real value and a NULL member still gets a stable key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 (32 lowercase hex digits) of the parts as text joined by ``-``.

    A NULL part is replaced by ``NULL_TOKEN``.  A single part hashes its own
    UTF-8 text.  Dates cast to ``YYYY-MM-DD``; pass pre-formatted text for
    timestamps that must keep all six fractional digits.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    texts = [F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *texts))

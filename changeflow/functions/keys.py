"""Surrogate keys: upper-case hex MD5 of parts joined by a pipe.

NULL parts are skipped together with their separator, and timestamps are
written with milliseconds, so a key is stable across engines that hash the
same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def millis_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return F.date_format(ts, MILLIS_FORMAT)


def surrogate_key(*parts: Column | str) -> Column:
    """Upper-case hex MD5 of the parts cast to text and joined by ``|``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.upper(F.md5(F.concat_ws(KEY_SEPARATOR, *[c.cast("string") for c in cols])))

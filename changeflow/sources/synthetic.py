"""Sample users for trying a pipeline end to end, generated in parallel.

Keys are distinct: ``n`` consecutive ids are mapped through an affine
permutation of ``key_range`` values, so no two rows share a key and no
set of seen keys is kept. Attributes are uniform draws from a seeded hash of
(seed, id), so the rows do not depend on how Spark partitions the range.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Client names the sample users draw from.
CLIENT_NAMES = ["aws", "azure", "gcp", "ali cloud", "oracle cloud"]


def _uniform(seed: int, salt: int, low: int, high: int):
    """A uniform integer in [low, high] from a hash of (seed, salt, id)."""
    return F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(high - low + 1))


def generate_users(
    spark: SparkSession, n: int, first_key: int = 101, key_range: int = 100, seed: int = 0,
    start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2025, 10, 1), partitions: int | None = None,
) -> DataFrame:
    """``n`` users with distinct keys in [first_key, first_key + key_range).

    ``n`` may equal ``key_range``. Columns: ``user_id``, ``program_start_date``
    (a date between ``start`` and ``end``, both included, as text),
    ``partner_id`` (2000-2005), ``program_id`` (90-110), ``test_status`` and
    ``client_name``, the ids as text.
    """
    if not 0 <= n <= key_range:
        raise ValueError("n must be between 0 and key_range")
    step = 1 + (seed % max(key_range - 1, 1))
    while math.gcd(step, key_range) != 1:
        step += 1
    offset = seed % key_range
    days = (end - start).days
    ids = spark.range(0, n, 1, partitions)
    key = F.lit(first_key) + F.pmod(F.col("id") * F.lit(step) + F.lit(offset), F.lit(key_range))
    return ids.select(
        key.cast("string").alias("user_id"),
        F.date_format(F.date_add(F.lit(start), _uniform(seed, 1, 0, days).cast("int")), "yyyy-MM-dd").alias("program_start_date"),
        _uniform(seed, 2, 2000, 2005).cast("string").alias("partner_id"),
        _uniform(seed, 3, 90, 110).cast("string").alias("program_id"),
        (_uniform(seed, 4, 0, 1) == 1).alias("test_status"),
        F.element_at(F.array(*[F.lit(c) for c in CLIENT_NAMES]), _uniform(seed, 5, 1, len(CLIENT_NAMES)).cast("int")).alias("client_name"),
    )

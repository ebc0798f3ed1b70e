"""Equi-joins that split hot keys, so no task receives a hot key's rows whole.

A hash join sends every row of a key to one task.  When one owner holds a
large share of all holdings, that task holds the share.  Here the large
side is first counted per key (a map-side partial aggregate, one narrow row
per key and task).  A key is *hot* when it has at least ``rows_per_bucket``
rows, whatever their share.  Each hot key's large-side rows are spread
over ``ceil(count / rows_per_bucket)`` buckets and its small-side rows are
copied into every bucket; the join then matches on the key and the bucket.

The table of hot keys has at most ``MOST_HOT`` rows, so it is safe to broadcast, and no
row is shuffled by the very key that is to be split.  If more keys are hot, those with the
most rows are split, and each of the others has less than one in ``MOST_HOT`` of all rows.

Every bucket holds all of the key's small-side rows, so whichever bucket a
large-side row lands in it meets exactly the partners a plain join would
give it: the result equals the plain join row for row.

The bucket is drawn per row from a seeded generator, so exact copies of one
row spread too.  The draw depends on the row's position in its input
partition; when the large side is read from files, as in every job of this
library, a recomputed task sees the same rows in the same order and draws
the same buckets.  A large side that comes straight out of a shuffle should
be checkpointed first, so that a retried task cannot draw differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdmark.sources.storage import written_table

DEFAULT_ROWS_PER_BUCKET = 1_000_000
MOST_HOT = 10_000

_BUCKETS = "_hot_buckets"
_SALT = "_hot_salt"
_HOT_KEY = "_hot_key"


def hot_keys(
    df: DataFrame,
    key: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Hot keys of ``df``, at most ``MOST_HOT``, with the number of buckets each needs."""
    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be positive")
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(_HOT_KEY)).agg(F.count(F.lit(1)).alias("_rows"))
    # In a full order, so that every use of the table sees the same keys.
    hot = counts.where(F.col("_rows") >= rows_per_bucket).orderBy(F.desc("_rows"), _HOT_KEY).limit(MOST_HOT)
    return hot.select(_HOT_KEY, F.ceil(F.col("_rows") / rows_per_bucket).cast("int").alias(_BUCKETS))


def written_hot_keys(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """:func:`hot_keys`, found once for several uses."""
    return written_table(hot_keys(df, key, rows_per_bucket), "hot-keys")


def in_bucket(large: DataFrame, key: str, hot: DataFrame, spread_by: str) -> DataFrame:
    """``large`` with the bucket of each row as ``_hot_salt``: 0, or for hot keys one that depends on ``spread_by`` alone."""
    tagged = large.join(F.broadcast(hot), large[key] == hot[_HOT_KEY], "left").drop(_HOT_KEY)
    return tagged.withColumn(_SALT, F.coalesce(F.pmod(F.xxhash64(spread_by), F.col(_BUCKETS)).cast("int"), F.lit(0))).drop(_BUCKETS)


def keep_known(large: DataFrame, small: DataFrame, large_key: str, small_key: str, hot: DataFrame, spread_by: str) -> DataFrame:
    """The rows of ``large`` whose key is in ``small``, with those of ``hot`` keys spread over several tasks.

    As the buckets depend on the values of ``spread_by``, ``large`` may come out of a shuffle.
    """
    keys = small.select(F.col(small_key).alias(large_key))
    tagged = keys.join(F.broadcast(hot), keys[large_key] == hot[_HOT_KEY], "left")
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)
    known = tagged.select(large_key, F.explode(copies).alias(_SALT))
    return in_bucket(large, large_key, hot, spread_by).join(known, [large_key, _SALT], "left_semi").drop(_SALT).select(*large.columns)


def split_hot_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    how: str = "inner",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seed: int = 17,
) -> DataFrame:
    """``large.join(small, large_key == small_key, how)`` with hot keys of ``large`` split.

    ``how`` is ``"inner"`` or ``"left"`` (every ``large`` row kept).  The
    columns are those of both sides, as a plain join returns them; the two
    key columns must have different names.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    if large_key == small_key:
        raise ValueError("name the two join keys differently")
    if how == "left":
        # NULL keys match nothing and would all hash to one task: keep those
        # rows out of the shuffle and give them empty partners directly.
        keyed = large.where(F.col(large_key).isNotNull())
        joined = _salted_join(keyed, small, large_key, small_key, "left", rows_per_bucket, seed)
        unmatched = large.where(F.col(large_key).isNull()).select(
            *large.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields]
        )
        return joined.unionByName(unmatched)
    # NULL keys match nothing; dropping them here lets the filter reach the scan.
    return _salted_join(large.where(F.col(large_key).isNotNull()), small, large_key, small_key, how, rows_per_bucket, seed)


def _salted_join(large, small, large_key, small_key, how, rows_per_bucket, seed):
    hot = F.broadcast(hot_keys(large, large_key, rows_per_bucket))

    tagged_large = large.join(hot, large[large_key] == hot[_HOT_KEY], "left").drop(_HOT_KEY)
    spread = F.floor(F.rand(seed) * F.col(_BUCKETS)).cast("int")
    salted_large = tagged_large.withColumn(
        _SALT, F.when(F.col(_BUCKETS).isNotNull(), spread).otherwise(F.lit(0))
    ).drop(_BUCKETS)

    tagged_small = small.join(hot, small[small_key] == hot[_HOT_KEY], "left").drop(_HOT_KEY)
    copies = F.when(F.col(_BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(_BUCKETS) - 1)).otherwise(
        F.array(F.lit(0))
    )
    salted_small = tagged_small.withColumn(_SALT, F.explode(copies)).drop(_BUCKETS)
    salted_small = salted_small.withColumnRenamed(_SALT, _SALT + "_s")

    condition = (salted_large[large_key] == salted_small[small_key]) & (
        salted_large[_SALT] == salted_small[_SALT + "_s"]
    )
    return salted_large.join(salted_small, condition, how).drop(_SALT, _SALT + "_s")

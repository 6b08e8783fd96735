"""Join helpers: null-safe, prefix and skew-aware joins, and join prefilters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.workspace import (
    get_broadcast_row_limit,
    materialize_lookup,
    materialize,
    is_input_below_broadcast_threshold,
    repartition_by_keys,
)

_EMPTY_PREFIX_SALT_BUCKETS = 1024
_ROWS_PER_BUCKET = 64
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 500
_FILTER_ROW_BYTES = 16
_KEYS_PER_WORD = 2


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_on_prefix(
    left: DataFrame, right: DataFrame, text: str, prefix: str
) -> DataFrame:
    """Join rows where the left `text` column starts with the right `prefix` column.

    The first character serves as an equi-join key, which avoids a nested loop join. An empty prefix matches every
    text, so it is replicated across salt buckets and each text probes one of them.
    """
    salt_key = f"'any ' || pmod(xxhash64(*), {_EMPTY_PREFIX_SALT_BUCKETS})"
    all_salts = f"transform(sequence(0, {_EMPTY_PREFIX_SALT_BUCKETS - 1}), number -> 'any ' || number)"
    texts = left.selectExpr(
        "*", f"explode(array({salt_key}, left({text}, 1))) AS _initial"
    )
    prefixes = right.selectExpr(
        "*",
        f"explode(if({prefix} = '', {all_salts}, array(left({prefix}, 1)))) AS _initial",
    )
    return (
        texts.join(prefixes, "_initial")
        .filter(f"startswith({text}, {prefix})")
        .drop("_initial")
    )


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, dense: bool = False
) -> DataFrame:
    """Inner join on keys that can be heavily skewed on both sides.

    Adaptive query execution detects skew by input size, so it misses a key with small input but huge output. The
    right rows of a hot key are therefore salted into small buckets and the left rows are replicated to each, making
    input size proportional to output size. A small right side is joined directly, unless `dense` is set, in which
    case it is salted too and the buckets are spread across partitions.
    """
    if not dense and is_input_below_broadcast_threshold(right):
        return left.join(right, list(keys))
    hot_keys = (
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / _ROWS_PER_BUCKET).alias("_shares"))
        .filter("_shares > 1")
    )
    # Once materialized, a small hot-key table is broadcast, so neither side is shuffled just to join with it.
    hot_keys = (
        hot_keys
        if is_input_below_broadcast_threshold(right)
        else materialize(hot_keys, "crowded-keys")
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    replicated = left.join(hot_keys, list(keys), "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = right.join(hot_keys, list(keys), "left").withColumn(
        "_share", F.pmod(F.xxhash64(*right.columns), num_salts)
    )
    replicated = (
        repartition_by_keys(replicated, *keys, "_share") if dense else replicated
    )
    return replicated.join(salted, [*keys, "_share"]).drop("_share", "_shares")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose integer `key` is in `keys_df`, or return `df` unchanged if that would shuffle it.

    The keys are encoded as a bitmap. For densely clustered values, it can be broadcast even when the keys
    themselves are far too large. If `df` is small enough to broadcast, it is also returned unchanged.
    """
    if is_input_below_broadcast_threshold(df):
        return df
    word = F.shiftright(key, 6).alias("_word")
    mask = f"shiftleft(1L, int({key} & 63))"
    bitmap = materialize_lookup(
        keys_df.groupBy(word).agg(F.expr(f"bit_or({mask}) AS _bits")), "wanted-keys"
    )
    if not is_input_below_broadcast_threshold(bitmap):
        return df
    return (
        df.select("*", word)
        .join(bitmap, "_word")
        .filter(f"(_bits & {mask}) != 0")
        .drop("_word", "_bits")
    )


def prefilter_by_bloom(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to rows whose keys are in the materialized `keys_df`, allowing false positives. `df` is not shuffled.

    A key set too large to broadcast is encoded as a Bloom filter that sets three bits of one word per key. Its size
    is capped at the broadcast limit; more keys only raise the false positive rate. Key types must match on both sides.
    """
    if is_input_below_broadcast_threshold(keys_df):
        return df.join(keys_df, list(keys), "left_semi")
    num_words = min(
        keys_df.count() // _KEYS_PER_WORD + 1,
        get_broadcast_row_limit(df.sparkSession, _FILTER_ROW_BYTES),
    )
    if not num_words:
        return df
    digest = F.xxhash64(*keys).alias("_digest")
    word = F.pmod(F.shiftright("_digest", 18), num_words).alias("_word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = (
        keys_df.select(digest).groupBy(word).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    probed = (
        df.select("*", digest)
        .select("*", word)
        .join(F.broadcast(bloom_filter), "_word")
    )
    return probed.filter(f"(~_bits & ({mask})) = 0").drop("_digest", "_word", "_bits")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized lookup table whose `count_col` holds the number of `df` rows per key.

    The 1,000 most frequent keys are salted across tasks, so no unsalted key holds more than 0.1% of the rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = (
        lookup.filter(F.col(count_col) > _ROWS_PER_SALT)
        .select(key, count_col)
        .distinct()
    )
    top_keys = frequent_keys.orderBy(F.desc(count_col), key).limit(_MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        top_keys.selectExpr(
            key,
            f"least(ceil({count_col} / {_ROWS_PER_SALT}), {num_partitions}) AS salts",
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt", "salts")


def with_group_aggregates(
    df: DataFrame, key: str, count_col: str, *aggregates: Column
) -> DataFrame:
    """Add the group's row count (`count_col`) and aggregates to each row. Unlike a window, this handles heavy skew."""
    materialized = materialize(df, "members")
    group_stats = materialize(
        materialized.groupBy(key).agg(F.count("*").alias(count_col), *aggregates),
        "groups",
    )
    return salted_join(materialized, group_stats, key, count_col)

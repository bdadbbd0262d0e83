"""Null-safe equi-joins, including a salted join for skewed keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import as_column
from salescope.operators.sampling import SAMPLES_PER_TASK, sample_approx_rows
from salescope.schemas import INT, schema_of
from salescope.session import can_broadcast, target_partition_count
from salescope.sources.storage import create_local_df

# Hot keys are salted so that an average task's rows fill about this many buckets.
_SALT_BUCKETS_PER_TASK = 4
_SAMPLES_PER_SALT_BUCKET = SAMPLES_PER_TASK // _SALT_BUCKETS_PER_TASK


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of each join key."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        as_column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left ``null_safe_join`` that handles skewed join keys in ``facts``.

    ``lookup`` is broadcast if its size is under ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled and each hot key is salted: its fact rows are bucketed by a
    hash of ``salt_cols``, and its lookup rows are replicated to every salt bucket.

    Hot keys are detected by sampling, which affects task balance but never the result. Pass
    ``sample_from`` to sample a table with a similar key distribution that is cheaper to scan.
    """
    if can_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)

    hot_keys = F.broadcast(
        _hot_keys(facts if sample_from is None else sample_from, keys)
    )
    n_buckets = F.coalesce("_pieces", F.lit(1))
    salted_facts = null_safe_join(facts, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), n_buckets).cast("int")
    )
    salted_lookup = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = null_safe_join(
        salted_facts.drop("_pieces"),
        salted_lookup.drop("_pieces"),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``incoming`` rows with no match on ``columns`` in a much larger ``existing`` table.

    A plain anti join would shuffle all of ``existing``, so it is prefiltered with a semi join on
    the row hashes of ``incoming``. This needs no shuffle as long as Spark can broadcast the
    hashes. The final anti join compares actual values, so hash collisions are harmless.

    ``incoming`` is read twice, so cache it if it is expensive to compute.
    """
    row_hash = F.xxhash64(*map(as_column, columns))
    hashes = incoming.select(row_hash.alias("_hash"))
    candidates = existing.join(hashes, row_hash == F.col("_hash"), "semi")
    return null_safe_join(
        incoming, candidates.select(*map(as_column, columns)), columns, "anti"
    )


def outer_join_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join aggregated DataFrames, returning one row per key found in any of them."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)


def _hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count for each.

    Each hot key holds over ``1 / n_buckets`` of the rows, so there are at most ``n_buckets`` of
    them regardless of table size.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * target_partition_count(facts.sparkSession)
    sample = sample_approx_rows(facts, n_buckets * _SAMPLES_PER_SALT_BUCKET)
    key_counts = sample.groupBy(*keys).agg(F.count("*").alias("_sampled"))
    hot_keys = key_counts.filter(F.col("_sampled") > _SAMPLES_PER_SALT_BUCKET).orderBy(
        F.desc("_sampled")
    )
    rows = [
        (*key, math.ceil(n / _SAMPLES_PER_SALT_BUCKET))
        for *key, n in hot_keys.take(n_buckets)
    ]
    key_types = {key: facts.schema[key].dataType for key in keys}
    return create_local_df(
        facts.sparkSession, rows, schema_of(**key_types, _pieces=INT)
    )

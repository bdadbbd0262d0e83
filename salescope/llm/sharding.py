"""Sharding by extendible hashing (Fagin et al., 1979): size-bounded files addressed by hash."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column
from salescope.llm.documents import (
    validate_documents,
    null_to_empty,
    pack_row,
    unpack_row,
)
from salescope.operators.joins import lookup_join
from salescope.sources.storage import materialize

SHARD_BYTES = 16 * 2**20

_HASH_BITS = 60
_ID_BYTES = 8
# Number of successive splits of each oversized bucket resolved in one pass over the sizes.
_BITS_PER_PASS = 10


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard, adding ``shard``, its ``depth`` and the row size ``n_bytes``.

    A row's size is its UTF-8 text length (0 for null) plus 8 bytes for the id. Its bucket is named
    ``s`` followed by the first ``depth`` bits of a hash of id and text. Starting from a single
    bucket, only buckets over ``max_bytes`` are split on the next bit. Assignment is therefore
    independent of row order, and adding documents splits only the shards that exceed the limit.

    A bucket with a single hash cannot be split. A document over the limit gets its own shard.
    Duplicate rows go to overflow shards within the limit, named ``<bucket>-<part>-<page>``.
    Null ids are hashed like any other. Existing columns with the output names are overwritten,
    and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    docs = validate_documents(docs)
    hashed_df = docs.select(
        pack_row(docs), *_hash_and_size(), F.spark_partition_id().alias("part")
    )
    directory_df = shard_directory(docs, max_bytes)
    is_overflow = (F.col("bucket_bytes") > max_bytes) & (F.col("n_documents") > 1)
    slot_bits, has_overflow = directory_df.agg(
        F.max("slot_bits"), F.bool_or(is_overflow)
    ).first()

    slotted_df = hashed_df.withColumn("slot", _prefix("hash", F.lit(slot_bits or 0)))
    assigned_df = lookup_join(
        slotted_df, directory_df, ["slot"], "inner", ["hash", "part"]
    )
    assigned_df = assigned_df.filter(_prefix("hash", "depth") == F.col("prefix"))
    if has_overflow:
        row_index = (
            F.row_number().over(Window.partitionBy("hash", "part").orderBy("n_bytes"))
            - 1
        )
        page = F.floor(
            row_index / F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
        )
        overflow_df = assigned_df.filter(is_overflow).withColumn(
            "shard", F.concat_ws("-", "shard", "part", page)
        )
        assigned_df = assigned_df.filter(~is_overflow).unionByName(overflow_df)
    return unpack_row(
        assigned_df, {"shard": "shard", "depth": "depth", "n_bytes": "n_bytes"}
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the data read back from it."""
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the directory mapping each ``slot`` (the first ``slot_bits`` of a hash) to its buckets.

    Each bucket has ``shard``, ``depth``, ``prefix``, ``n_documents``, ``bucket_bytes`` and the size
    of its ``largest`` row; empty buckets are omitted. A shallow bucket spans several slots. The
    directory stops doubling at eight slots per bucket, so deeper buckets share a slot.
    """
    buckets_df = _buckets(validate_documents(docs), max_bytes)
    n_buckets, max_depth = buckets_df.agg(F.count("*"), F.max("depth")).first()
    slot_bits = F.lit(min(max_depth or 0, n_buckets.bit_length() + 2))

    suffix_bits = _HASH_BITS - F.col("depth")
    min_hash = F.call_function("shiftleft", F.col("prefix"), suffix_bits)
    max_hash = F.call_function("shiftleft", F.col("prefix") + 1, suffix_bits) - 1
    slots = F.sequence(_prefix(min_hash, slot_bits), _prefix(max_hash, slot_bits))
    shard_name = F.concat(F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
    entries_df = buckets_df.withColumns({"shard": shard_name, "slot_bits": slot_bits})
    return materialize(entries_df.withColumn("slot", F.explode(slots)))


def _hash_and_size() -> list[Column]:
    return [
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS).alias(
            "hash"
        ),
        (F.octet_length(null_to_empty("text")).cast("bigint") + _ID_BYTES).alias(
            "n_bytes"
        ),
    ]


def _prefix(hash_col: ColumnOrName, depth: ColumnOrName) -> Column:
    return F.call_function(
        "shiftright", as_column(hash_col), _HASH_BITS - as_column(depth)
    )


def _totals() -> list[Column]:
    return [
        F.sum("n_documents").alias("n_documents"),
        F.sum("bucket_bytes").alias("bucket_bytes"),
        F.max("largest").alias("largest"),
    ]


def _buckets(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Iteratively split oversized buckets until each fits in ``max_bytes`` or has a single hash."""
    sizes_df = docs.select(*_hash_and_size()).withColumns(
        {
            "n_documents": F.lit(1),
            "bucket_bytes": F.col("n_bytes"),
            "largest": F.col("n_bytes"),
        }
    )
    hashes_df = pending_df = materialize(sizes_df.groupBy("hash").agg(*_totals()))
    resolved_dfs = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = F.lit(min_depth + _BITS_PER_PASS)
        cell = _prefix("hash", max_depth).alias("cell")
        cells_df = pending_df.groupBy(cell).agg(
            F.min("hash").alias("hash"), F.count("*").alias("n_hashes"), *_totals()
        )
        # A cell's bucket is its shortest hash prefix that needs no further split.
        prefix_window = Window.partitionBy("depth", _prefix("hash", "depth"))
        within_limit = F.sum("bucket_bytes").over(prefix_window) <= max_bytes
        cells_df = materialize(
            cells_df.withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), max_depth))
            )
            .withColumn(
                "is_final", within_limit | (F.sum("n_hashes").over(prefix_window) == 1)
            )
            .groupBy(*cells_df.columns)
            .agg(F.min(F.when(F.col("is_final"), F.col("depth"))).alias("depth"))
        )
        resolved_dfs.append(cells_df.filter(F.isnotnull("depth")))
        oversized_df = cells_df.filter(F.isnull("depth")).select("cell")
        if oversized_df.isEmpty():
            break
        pending_df = lookup_join(
            hashes_df.select("*", cell), oversized_df, ["cell"], "inner", ["hash"]
        )
    cells_df = reduce(lambda a, b: a.unionByName(b), resolved_dfs)
    return cells_df.groupBy("depth", _prefix("hash", "depth").alias("prefix")).agg(
        *_totals()
    )

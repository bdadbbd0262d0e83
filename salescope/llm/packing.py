"""Packing of tokenised documents into as few training sequences as possible."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salescope.functions.columns import null_to_zero
from salescope.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    segment_ids,
)
from salescope.llm.bin_packing import best_fit, improve_by_swaps
from salescope.llm.bpe import SLICE_BYTES, BpeCodec
from salescope.llm.documents import (
    validate_documents,
    pack_row,
    unpack_row,
    valid_utf8_text,
)
from salescope.llm.workers import Columns, annotate, ship_package, to_arrow_table
from salescope.schemas import BIGINT, BINARY, schema_of
from salescope.sources.storage import materialize

CAPACITY = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENTS_SCHEMA = schema_of(row_no=BIGINT, sequence_id=BIGINT, offset=BIGINT)


def chunk_documents(
    docs: DataFrame, codec: BpeCodec, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Each output row has ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text yields only ``end_id``. Every row of ``docs`` is chunked
    independently, regardless of its id or length; other columns are ignored.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_chunk(texts: pa.Array) -> Columns:
        encoded = broadcast_codec.value.encode(texts)
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), ends, end_id).astype(_TOKEN_ID_DTYPE)
        lengths = np.diff(ends, prepend=0) + 1
        chunk_offsets = lengths_to_offsets(-(-lengths // capacity))
        text_ids = segment_ids(chunk_offsets)
        starts = lengths_to_offsets(lengths)[text_ids] + capacity * (
            np.arange(len(text_ids)) - chunk_offsets[text_ids]
        )
        chunks = binary_array(
            ids, _TOKEN_ID_DTYPE.itemsize * np.append(starts, len(ids))
        )
        return {"pieces": list_array(chunks, chunk_offsets)}

    texts_df = validate_documents(docs).select("doc_id", "text")
    chunked_df = annotate(
        texts_df,
        valid_utf8_text(),
        encode_and_chunk,
        schema_of(pieces=ArrayType(BINARY)),
        SLICE_BYTES,
    )
    return chunked_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast(BIGINT) * capacity).alias("start"),
        (F.octet_length("ids") / _TOKEN_ID_DTYPE.itemsize).cast(BIGINT).alias("length"),
        "ids",
    )


def pack_pieces(
    chunks_df: DataFrame, capacity: int = CAPACITY, chunks_per_group: int = 2**14
) -> DataFrame:
    """Bin-pack rows into sequences, adding ``sequence_id`` and ``offset``.

    Each ``length`` must be between 0 and ``capacity``; null counts as 0. A sequence holds at most
    ``capacity`` tokens, laid out contiguously from offset 0. All rows and columns are preserved,
    including duplicate rows, and empty input produces no sequences.

    Rows are hash-partitioned into groups of about ``chunks_per_group``, and each group is packed
    by best fit and improved by swaps. Those tasks receive lengths rather than payloads, and the
    grouping costs about one extra sequence per group. The hash also breaks ties. It covers
    ``doc_id``, ``piece`` and ``length``, so packing is independent of the input partitioning when
    rows are unique on these columns.
    """
    ship_package(chunks_df.sparkSession)
    row_no = F.monotonically_increasing_id().alias("row_no")
    indexed_df = materialize(
        chunks_df.select(
            pack_row(chunks_df), row_no, F.spark_partition_id().alias("part")
        )
    )
    n_groups = max(math.ceil(indexed_df.count() / chunks_per_group), 1)
    keys = [
        F.col("row")[name]
        for name in ("doc_id", "piece", "length")
        if name in chunks_df.columns
    ]
    # Salt duplicate keys within a partition, leaving the first occurrence unsalted.
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*keys, "part").orderBy("row_no")) > 1
    )
    lengths_df = indexed_df.select(
        "row_no",
        F.xxhash64(*keys, F.when(is_duplicate, F.col("row_no"))).alias("lot"),
        null_to_zero(F.col("row.length")).cast(BIGINT).alias("length"),
    ).withColumn("group", F.pmod("lot", F.lit(n_groups)))
    placements_df = lengths_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity), _PLACEMENTS_SCHEMA
    )
    return unpack_row(
        indexed_df.join(placements_df, "row_no"),
        {"sequence_id": "sequence_id", "offset": "offset"},
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate chunks into sequences with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("length"),
        sorted_chunks.doc_id.alias("doc_ids"),
        sorted_chunks.offset.alias("offsets"),
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("lot", "ascending"), ("row_no", "ascending")])
    lengths = group["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must lie between 0 and {capacity}")
    sizes = lengths.tolist()
    bins = improve_by_swaps(best_fit(sizes, capacity), sizes, capacity)

    items, bin_offsets = np.concatenate(bins), lengths_to_offsets(
        [len(items) for items in bins]
    )
    bin_ids = segment_ids(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[items])
    placements = {
        "row_no": group["row_no"].take(items),
        "sequence_id": (group["group"][0].as_py() << 32) + bin_ids,
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
    }
    return to_arrow_table(placements, _PLACEMENTS_SCHEMA)

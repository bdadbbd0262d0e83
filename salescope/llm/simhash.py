"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import (
    min_per_group,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_substrings,
)
from salescope.llm.bloom import split_match_candidates
from salescope.llm.components import connected_components
from salescope.llm.documents import (
    validate_documents,
    first_by_id,
    first_row,
    pack_row,
    unpack_row,
)
from salescope.llm.gray_index import GrayIndex
from salescope.llm.texts import WordSpans
from salescope.llm.workers import Columns, annotate, ship_package, to_arrow_table
from salescope.operators.joins import lookup_join
from salescope.schemas import BIGINT, schema_of
from salescope.session import target_partition_count
from salescope.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_FINGERPRINTS_PER_INDEX = 2048
_LINKS_SCHEMA = schema_of(fingerprint=BIGINT, representative=BIGINT)


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in over half of a text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces;
    repeated shingles count each time. A shorter text forms a single shingle, and null or blank
    text has fingerprint 0.
    """
    compute_fn = partial(_simhashes, shingle_words=shingle_words)
    return annotate(
        validate_documents(docs), "text", compute_fn, schema_of(fingerprint=BIGINT)
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. The
    component id is the lowest ``doc_id`` in the connected component, and is null only if all its
    ids are null. Null and blank texts share fingerprint 0, and long texts are not truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    row_id = F.monotonically_increasing_id().alias("row_no")
    hashed_df = materialize(
        with_simhash(docs, shingle_words).select("doc_id", "fingerprint", row_id)
    )
    members_df = _with_roots(hashed_df, first_by_id(), max_distance)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled_df = lookup_join(
        members_df.drop("first"), component_ids_df, ["root"], "inner", ["fingerprint"]
    )
    joined_df = lookup_join(hashed_df, labeled_df, ["fingerprint"], "inner", ["row_no"])
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each ``near_duplicates`` component.

    Null ids sort last. Ties on id are broken by the remaining values, and only one copy of a
    duplicate row is kept. All columns are preserved regardless of name, and empty input returns
    no rows.

    Rows are selected using only ids and hashes. A text is shuffled only if it matches a Bloom
    filter built from the rows to drop.
    """
    docs = validate_documents(docs)
    row_key = F.concat_ws(":", "doc_id", F.md5("text")).alias("identity")
    hashed_df = with_simhash(docs, shingle_words).select(
        "doc_id", "fingerprint", row_key
    )
    hashed_df = materialize(hashed_df)
    members_df = _with_roots(hashed_df, first_by_id("identity"), max_distance)
    keep_keys_df = members_df.groupBy("root").agg(
        F.min("first").identity.alias("identity")
    )

    signed_counts_df = hashed_df.select("identity", F.lit(1)).union(
        keep_keys_df.select("identity", F.lit(-1))
    )
    drop_counts_df = (
        signed_counts_df.toDF("identity", "n")
        .groupBy("identity")
        .agg(F.sum("n").alias("n"))
    )
    drop_keys_df = drop_counts_df.filter(F.col("n") > 0)
    unmatched_df, candidates_df = split_match_candidates(
        docs.select(row_key, pack_row(docs)), "identity", drop_keys_df
    )
    deduped_df = candidates_df.groupBy("identity").agg(first_row(docs).alias("row"))
    return unpack_row(
        unmatched_df.unionByName(deduped_df.join(keep_keys_df, "identity", "semi"))
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = 2**15,
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the near-duplicate components.

    Fingerprints are bucketed into cells of at most ``cell_capacity`` so that every pair within
    ``max_distance`` shares a cell. Each task indexes a few cells, searches the index, and links
    each ``fingerprint`` to the ``representative`` of its local component. The full set of
    matching pairs is never emitted.
    """
    if not 0 <= max_distance < cell_capacity.bit_length():
        raise ValueError("max_distance must lie between 0 and log2(cell_capacity)")
    spark = fingerprints_df.sparkSession
    ship_package(spark)
    members_df = _cells(fingerprints_df, max_distance + 1, cell_capacity)
    n_indexes = max(
        math.ceil(members_df.count() / _FINGERPRINTS_PER_INDEX),
        target_partition_count(spark),
    )

    def link_group(table: pa.Table) -> pa.Table:
        index = GrayIndex(table["fingerprint"].to_numpy().view(np.uint64))
        values = index.fingerprints.view(np.int64)
        groups = index.groups(max_distance)
        representatives = min_per_group(values, groups)[groups]
        needs_link = values != representatives
        return to_arrow_table(
            {
                "fingerprint": values[needs_link],
                "representative": representatives[needs_link],
            },
            _LINKS_SCHEMA,
        )

    assigned_df = members_df.select(
        "fingerprint", F.pmod("cell", F.lit(n_indexes)).alias("index_no")
    )
    return assigned_df.groupBy("index_no").applyInArrow(link_group, _LINKS_SCHEMA)


def _simhashes(texts: pa.Array, shingle_words: int) -> Columns:
    words = WordSpans(pc.ascii_lower(texts))
    sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
    shingles = words.joined(
        concat_ranges(words.offsets[:-1], n_shingles), np.repeat(sizes, n_shingles)
    )
    digests = map(
        xxhash.xxh64_intdigest, iter_substrings(*shingles), repeat(_HASH_SEED)
    )
    byte_planes = np.fromiter(digests, "<u8").view(np.uint8).reshape(-1, 8).T.copy()

    offsets = lengths_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = segment_sums(byte_planes[bit // 8] >> (bit % 8) & 1, offsets)
        fingerprints |= (2 * bit_counts > n_shingles).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def _with_roots(
    hashed_df: DataFrame, first_row_agg: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its component's ``root``."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(first_row_agg.alias("first"))
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))
    joined_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return materialize(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))


def _cells(fingerprints_df: DataFrame, n_bands: int, capacity: int) -> DataFrame:
    """Bucket fingerprints by band, returning ``fingerprint`` and ``cell`` rows.

    Fingerprints that differ in fewer than ``n_bands`` bits match on at least one band, so each
    band value defines a cell. Oversized cells are split again on the bits that vary within them.
    """
    masks_df = fingerprints_df.sparkSession.range(1).select(
        _band_masks(F.lit(-1).cast(BIGINT), n_bands)
    )
    initial_bands = F.lit(masks_df.first().bands).cast("array<bigint>").alias("bands")
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).alias("cell"), initial_bands
    )
    resolved_dfs = []
    while True:
        band_value = F.col("fingerprint").bitwiseAND(F.col("band"))
        members_df = pending_df.withColumn("band", F.explode("bands")).select(
            "fingerprint", F.xxhash64("cell", "band", band_value).alias("cell")
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cells_df = members_df.groupBy("cell").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized_df = cells_df.filter(
            (F.col("n") > capacity) & (F.bit_count("varying") >= n_bands)
        )
        oversized_df = materialize(
            oversized_df.select("cell", _band_masks(F.col("varying"), n_bands))
        )
        if oversized_df.isEmpty():
            return reduce(lambda a, b: a.unionByName(b), resolved_dfs, members_df)
        members_df = materialize(
            lookup_join(members_df, oversized_df, ["cell"], "left", ["fingerprint"])
        )
        resolved_dfs.append(members_df.filter(F.isnull("bands")).drop("bands"))
        pending_df = members_df.filter(F.isnotnull("bands"))


def _band_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across ``n_bands`` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast(BIGINT), lambda a, b: a.bitwiseOR(b)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask).alias(
        "bands"
    )

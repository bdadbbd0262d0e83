"""Partition documents into size-bounded blocks for multi-pass operators."""

import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.functions.columns import total
from salescope.llm.documents import pack_row
from salescope.llm.workers import Columns, ship_package, to_arrow_table
from salescope.session import target_partition_count

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def repartition_round_robin(df: DataFrame, group_col: str) -> DataFrame:
    """Assign consecutive group IDs to partitions round-robin, avoiding hash partitioning skew."""
    keyed_df = df.withColumn(group_col, F.col(group_col).cast("int"))
    return keyed_df.repartitionById(target_partition_count(df.sparkSession), group_col)


class DocumentBlocks:
    """Document blocks with columns ``block``, ``doc_id``, ``text`` and ``row`` (text nulled out).

    Texts are shuffled once, and all passes in a query plan reuse the same shuffle files. Blocks are
    assigned by hashing the ID, text and input partition ID, so duplicates are distributed evenly
    even when they share an ID, and the assignment is deterministic across task retries.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        self.n_bytes, n_rows = docs.agg(
            total(F.octet_length("text")), F.count("*")
        ).first()
        n_blocks = self.count_for(self.n_bytes + _ROW_BYTES * n_rows, block_bytes)
        block_id = F.pmod(
            F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks)
        )
        row_struct = pack_row(docs).withField("text", F.lit(None).cast("string"))
        blocks_df = docs.select(
            block_id.alias("block"), "doc_id", "text", row_struct.alias("row")
        )
        self.row_type = blocks_df.schema["row"].dataType
        self._groups = repartition_round_robin(blocks_df, "block").groupBy("block")

    def count_for(self, total_size: int, group_size: int) -> int:
        """Return the number of groups needed for ``total_size``, at least one per partition."""
        return max(
            math.ceil(total_size / group_size), target_partition_count(self.spark)
        )

    def apply(
        self, func: Callable[..., Columns], schema: StructType, **side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func(block, rows, **side_inputs)`` on each block, with deterministic row order.

        Each side input must have a ``block`` column. A call receives only the rows for its block.
        """
        names = list(side_inputs)

        def process_block(rows: pa.Table, **side_tables: pa.Table) -> pa.Table:
            sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            (batch,) = sorted_rows.combine_chunks().to_batches()
            return to_arrow_table(
                func(batch["block"][0].as_py(), batch, **side_tables), schema
            )

        def process_cogroup(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            side_arrays = {
                name: side_rows[name].combine_chunks().drop_null() for name in names
            }
            return process_block(
                rows,
                **{n: pa.Table.from_struct_array(v) for n, v in side_arrays.items()}
            )

        if not side_inputs:
            return self._groups.applyInArrow(lambda rows: process_block(rows), schema)
        struct_dfs = [
            side_df.select(
                "block", F.struct(*side_df.drop("block").columns).alias(name)
            )
            for name, side_df in side_inputs.items()
        ]
        union_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
        )
        side_groups = repartition_round_robin(union_df, "block").groupBy("block")
        return self._groups.cogroup(side_groups).applyInArrow(process_cogroup, schema)

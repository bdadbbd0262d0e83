"""Input versioning: a checksum manifest and a deduplicated, content-addressed file store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.joins import lookup_join
from salescope.schemas import BIGINT, BINARY, STRING, schema_of
from salescope.sources.batches import BatchTable
from salescope.sources.folders import Workbooks, open_workbooks
from salescope.sources.storage import materialize, write_table

_CONTENT_KEY = ["md5", "size"]


def version_workbooks(
    sources: Mapping[str, Workbooks], output_dir: str
) -> dict[str, DataFrame]:
    """Append each source's new file ``contents`` to the store and write the ``manifest``.

    The manifest has one row per file, including unreadable files. ``first_file_id`` is the earliest
    file in the same source with identical bytes; later duplicates are flagged ``is_resent``. The
    previous manifest is overwritten only after every listed file has been verified in the store.
    """
    deliveries = {
        name: open_workbooks(workbooks) for name, workbooks in sources.items()
    }
    content_dfs, entry_dfs = [], []
    for name, delivery in deliveries.items():
        files = _with_checksum(delivery.files)
        content_dfs.append(files.select(*_CONTENT_KEY, "content"))
        metadata = delivery.identified(files.drop("content")).withColumn(
            "source", F.lit(name)
        )
        entry_dfs.append(metadata.select("source", "file_id", "path", *_CONTENT_KEY))
    entries = materialize(reduce(DataFrame.union, entry_dfs))

    store = _open_content_store(entries.sparkSession, output_dir)
    deduped = reduce(DataFrame.union, content_dfs).dropDuplicates(_CONTENT_KEY)
    store.write(deduped.join(store.read(), _CONTENT_KEY, "anti"), store.next_batch_id())
    verify_contents(entries, output_dir)

    join_keys = ["source", *_CONTENT_KEY]
    first_file_ids = entries.groupBy(*join_keys).agg(
        F.min("file_id").alias("first_file_id")
    )
    manifest = lookup_join(
        entries, first_file_ids, join_keys, "inner", ["file_id"]
    ).withColumn("is_resent", F.col("file_id") != F.col("first_file_id"))
    return {
        "manifest": write_table(manifest, f"{output_dir}/manifest"),
        "contents": store.read(),
    }


def verify_contents(manifest: DataFrame, output_dir: str) -> None:
    """Raise if any manifest file is missing from the store or fails its checksum or size check."""
    contents = _open_content_store(manifest.sparkSession, output_dir).read()
    is_intact = (F.md5("content") == F.col("md5")) & (
        F.octet_length("content") == F.col("size")
    )
    expected = manifest.groupBy(*_CONTENT_KEY).agg(F.min("path").alias("path"))
    if missing := expected.join(
        contents.filter(is_intact), _CONTENT_KEY, "anti"
    ).first():
        raise RuntimeError(f"the store has no intact copy of {missing.path}")


def restore_workbooks(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Join the manifest to the store to restore each file's original ``content``."""
    contents = _open_content_store(manifest.sparkSession, output_dir).read()
    return lookup_join(manifest, contents, _CONTENT_KEY, "inner", ["source", "file_id"])


def _open_content_store(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = schema_of(md5=STRING, size=BIGINT, content=BINARY)
    return BatchTable(spark, f"{output_dir}/contents", schema)


def _with_checksum(files: DataFrame) -> DataFrame:
    content = F.coalesce("content", F.lit(b""))
    return files.withColumns(
        {
            "content": content,
            "md5": F.md5(content),
            "size": F.octet_length(content).cast(BIGINT),
        }
    )

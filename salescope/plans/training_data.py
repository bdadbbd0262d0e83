"""Full and incremental builds of the stored training table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import dedup_rows, undated_sales
from salescope.operators.history import CUSTOMER_MONTH, brand_months
from salescope.operators.joins import find_new_rows
from salescope.operators.training import (
    build_activity_runs,
    point_in_time_table,
    build_training_rows,
    training_table,
)
from salescope.schemas import (
    CUSTOMERS_SCHEMA,
    SALES_SCHEMA,
    TARGET_BRAND,
    TRAINING_SCHEMA,
    enforce_schema,
    enforce_input_schemas,
)
from salescope.sources.batches import BATCH, BatchTable
from salescope.sources.storage import cached, write_tables


def build_training_table(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    brand: str = TARGET_BRAND,
    point_in_time: bool = False,
) -> dict[str, DataFrame]:
    """Write ``training_table``, and write sales without a valid month to ``undated_sales``.

    With ``point_in_time``, the features come from strictly earlier months.
    """
    sales, customers = enforce_input_schemas(sales, customers)
    build_table = point_in_time_table if point_in_time else training_table
    return write_tables(
        {
            "training_table": build_table(sales, customers, brand),
            "undated_sales": undated_sales(sales),
        },
        output_dir,
    )


class IncrementalTrainingTable:
    """A training table updated from batches of sales, handling late-arriving and duplicate rows.

    The directory also stores the distinct sales, for deduplication across batches, and their
    activity runs (``stretches``), for rebuilding a customer's history without rereading sales.
    A batch is committed by its last step, the write to the training table; until then, a retry
    overwrites any partial output.

    Only sales are applied incrementally. Rebuild the table if the customer data changes.
    """

    def __init__(self, customers: DataFrame, path: str, brand: str = TARGET_BRAND):
        self._spark = customers.sparkSession
        self._path = path
        self._brand = brand
        self._customers = enforce_schema(customers, CUSTOMERS_SCHEMA, "customers")
        self._table = BatchTable(
            self._spark, f"{path}/training_table", TRAINING_SCHEMA, CUSTOMER_MONTH
        )

    def read(self) -> DataFrame:
        """Return the training table for all sales applied so far."""
        return self._table.read()

    def apply(self, batch: DataFrame) -> None:
        """Apply a sales batch, ignoring duplicates. Batches must be in ascending ``seq`` order."""
        batch = enforce_schema(batch, SALES_SCHEMA, "sales")
        batch_id = self._table.next_batch_id()
        sales_table = BatchTable(self._spark, f"{self._path}/sales", batch.schema)
        existing_sales = sales_table.read(before=batch_id)
        with cached(dedup_rows(batch)) as deduped:
            sales_table.write(
                find_new_rows(deduped, existing_sales, batch.drop("seq").columns),
                batch_id,
            )
        new_sales = sales_table.read_batch(batch_id)

        first_seq = new_sales.agg(F.min("seq")).first()[0]
        if first_seq is None:
            return
        if not existing_sales.filter(F.col("seq") >= first_seq).isEmpty():
            raise ValueError(
                f"batches must come by ascending seq, but {first_seq} is in the past"
            )

        new_runs = build_activity_runs(new_sales, self._brand)
        runs_table = BatchTable(self._spark, f"{self._path}/stretches", new_runs.schema)
        runs_table.write(new_runs, batch_id)
        affected_ids = runs_table.read_batch(batch_id).select("customer_id")
        history = runs_table.read_stamped(
            before=batch_id + 1, matching=affected_ids.distinct()
        )
        runs_by_customer = runs_table.read_batch(batch_id).groupBy("customer_id")
        affected_months = (
            brand_months(history, order=(BATCH, "stretch"))
            .join(runs_by_customer.agg(F.min("month").alias("since")), "customer_id")
            .filter(F.col("month") >= F.col("since"))
        )
        self._table.write(
            build_training_rows(affected_months, self._customers), batch_id
        )

    def backfill(self, sales: DataFrame, n_batches: int = 3) -> None:
        """Backfill sales in equal ``seq`` ranges, so an interruption loses at most one batch."""
        min_seq, max_seq = sales.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        bounds = [
            min_seq + (max_seq + 1 - min_seq) * i // n_batches
            for i in range(n_batches + 1)
        ]
        for start, end in pairwise(bounds):
            self.apply(sales.filter(F.col("seq").between(start, end - 1)))

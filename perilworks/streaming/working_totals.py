"""Control totals updated incrementally as files arrive for the working table."""

from pyspark.sql import DataFrame, SparkSession

from perilworks.operators.totals.working import compute_product_totals
from perilworks.sources.store import Store
from perilworks.streaming.portions import (
    FileStreamSource,
    UpsertTable,
    run_micro_batches,
)


def follow_working_totals(
    spark: SparkSession,
    inbox: FileStreamSource,
    store: Store,
    product_groups: DataFrame,
) -> DataFrame:
    """Aggregate new files and upsert the running totals per period, peril and product group.

    Each file is counted exactly once, even across restarts. The streaming state is no larger
    than the result.
    """
    table = UpsertTable(
        store, "running_totals", ["date_value", "peril", "product_group"]
    )
    totals = compute_product_totals(inbox.read(spark, "exposures"), product_groups)
    table.create(totals.schema)
    run_micro_batches(totals, inbox, store, table.name, "update", table.upsert)
    return table.read()

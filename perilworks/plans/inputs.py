"""Input readers shared by multiple jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from perilworks.operators.workflow.batches import select_batches, with_batch_states
from perilworks.sources.tables import Input, read_table, read_tables, read_stored_table


def read_databases(
    spark: SparkSession, data_dir: Input, condition: Column
) -> list[DataFrame]:
    """Read the accounts and locations of the exposure databases that match ``condition``."""
    tables = read_tables(spark, data_dir, "edm_accounts", "edm_locations")
    return [table.filter(condition) for table in tables]


def read_batches(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Read the batches stored by the batch jobs, falling back to those in the cycle steps."""
    stored_batches = read_stored_table(data_dir, "batches")
    return (
        select_batches(read_table(spark, data_dir, "cycle_steps"))
        if stored_batches is None
        else stored_batches
    )


def read_steps(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Read the cycle steps, each with the latest known state of its batch."""
    steps = read_table(spark, data_dir, "cycle_steps")
    stored_batches = read_stored_table(data_dir, "batches")
    return steps if stored_batches is None else with_batch_states(steps, stored_batches)

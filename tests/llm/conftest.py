import random
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import configured

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "votes",
    "spans",
    "id",
    "size",
    "slot",
    "node",
    "data",
    "digest",
)


@pytest.fixture(scope="module", autouse=True)
def few_small_partitions(spark) -> Iterator[None]:
    """Force multiple partitions and Arrow batches on small inputs to test their boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from tuples, backed by two Parquet files."""

    def make_table(rows: list[tuple], schema: str) -> DataFrame:
        table_dir = tmp_path_factory.mktemp("rows")
        spark_schema = StructType.fromDDL(schema)
        for part in range(2):
            records = [dict(zip(spark_schema.names, row)) for row in rows[part::2]]
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
            pq.write_table(arrow_table, table_dir / f"{part}.parquet")
        return spark.read.schema(spark_schema).parquet(str(table_dir))

    return make_table


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds documents from (id, text) pairs plus ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id bigint",
            *[f"{name} string" for name in ("text", *CONFLICTING_COLUMNS)],
        ]
    )
    return lambda pairs: table(
        [(*pair, *CONFLICTING_COLUMNS) for pair in pairs], schema
    )


@pytest.fixture(scope="session")
def prose():
    """Return a factory for sentences of synthetic words, deterministic for a given seed."""

    def generate_text(seed: int, n_words: int) -> str:
        rng = random.Random(seed)
        syllables = "ba ke li mo nu ré sa te vi zo".split()
        words = [
            rng.choice(
                ["the", "of", "and", *["".join(rng.choices(syllables, k=3))] * 6]
            )
            for _ in range(n_words)
        ]
        lines = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
        return "\n".join(f"{line.capitalize()}." for line in lines)

    return generate_text

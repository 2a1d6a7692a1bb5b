import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilworks.session import build_session
from perilworks.sources.schemas import SCHEMAS
from perilworks.sources.store import Store
from tests.damage import concentrate, damage
from tests.support import configured

# The test tables are small, so query planning and compilation take far longer than execution.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# On a cluster most joins shuffle, and the session may be in any time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            **FAST_STARTUP_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(spark_dir))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes input tables from lists of dicts.

    Omitted tables are empty and omitted columns are null.
    """

    def write_tables(**tables: list[dict]) -> str:
        tables_dir = tmp_path_factory.mktemp("tables")
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(arrow_table, tables_dir / f"{name}.parquet")
        return str(tables_dir)

    return write_tables


@pytest.fixture(scope="module", params=["given", "damaged", "skewed", "empty"])
def any_tables(request, spark, data_root, make_tables) -> Iterator[str]:
    """Yield the directory of each test data variant: original, corrupted, skewed and empty."""
    source_dir = data_root / "sf0.01"

    def write_variant(transform) -> str:
        rows = {
            name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
            for name in SCHEMAS
        }
        return make_tables(**{name: transform(name, rows[name]) for name in SCHEMAS})

    if request.param == "skewed":
        with configured(spark, CLUSTER_LIKE_SETTINGS):
            yield write_variant(concentrate)
    elif request.param == "damaged":
        yield write_variant(damage)
    else:
        yield str(source_dir) if request.param == "given" else make_tables()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))

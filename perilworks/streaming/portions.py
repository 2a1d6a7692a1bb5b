"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.functions.columns import any_of
from perilworks.operators.relational import get_last_per_key, semi_join
from perilworks.sources.schemas import SCHEMAS
from perilworks.sources.store import Store

# Compact the folders appended by individual micro-batches once their count exceeds this limit.
MAX_PARTS = 30


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files as they arrive in a folder.

    With a trigger ``interval`` such as '1 minute', the query runs until the application stops.
    Without one, it processes the available files, ``files_per_portion`` per micro-batch, and exits.
    """

    folder: str
    files_per_portion: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if self.files_per_portion:
            reader = reader.option("maxFilesPerTrigger", self.files_per_portion)
        return reader.parquet(self.folder)


def run_micro_batches(
    stream: DataFrame,
    source: FileStreamSource,
    store: Store,
    name: str,
    output_mode: str,
    process_micro_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch and its ID to ``process_micro_batch``, resuming checkpoint ``name``.

    The ID is committed atomically with the micro-batch's changes to the store. When Spark replays
    a micro-batch after a restart, it is therefore either applied for the first time or skipped.
    """
    marker_name = f"{name}_last_portion"

    def process_once(df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id <= store.marker(marker_name, -1):
            # Stateful operators save their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        with store.commit():
            process_micro_batch(df, micro_batch_id)
            store.set_marker(marker_name, micro_batch_id)

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_once)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{store.root}/streams/{name}").awaitTermination()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Upserts append rows tagged with the micro-batch ID, and reads return the latest version of
    each key.
    """

    store: Store
    name: str
    keys: Sequence[str]

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before any data arrives."""
        if self.name not in self.store:
            self.store.publish(
                self.name, None, StructType(list(schema)).add("portion", "long")
            )

    def upsert(self, rows: DataFrame, micro_batch_id: int) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage."""
        written_df = self.store.append(
            self.name, _with_micro_batch_id(rows, micro_batch_id)
        )
        if len(self.store.folders(self.name)) > MAX_PARTS:
            self.store.replace(
                self.name,
                _with_micro_batch_id(self.read(), micro_batch_id).orderBy(*self.keys),
            )
        return written_df.drop("portion")

    def read(self) -> DataFrame:
        versions_df = self.store.read(self.name)
        columns = versions_df.drop("portion").columns
        value_columns = [name for name in columns if name not in self.keys]
        return get_last_per_key(
            versions_df, self.keys, ["portion"], value_columns
        ).select(columns)


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table of all ingested rows, for results that must be recomputed per key.

    ``key`` is an ID or timestamp column. New micro-batches accumulate in '<name>_recent' and are
    then compacted into one sorted folder of the main table, so no row is rewritten more than once.
    """

    store: Store
    name: str
    key: str

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append a micro-batch's rows and return them as read back from storage."""
        written_df = self.store.append(self._recent, rows)
        if len(self.store.folders(self._recent)) > MAX_PARTS:
            with self.store.commit():
                self.store.append(
                    self.name, self.store.read(self._recent).orderBy(self.key)
                )
                self.store.publish(self._recent, None, rows.schema)
        return written_df

    def read(self) -> DataFrame:
        return self.store.read(
            *[name for name in (self._recent, self.name) if name in self.store]
        )

    def touched_by(self, added: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
        """Return the history followed by each of ``other_dfs``, filtered to the keys in ``added``.

        IDs and timestamps increase over time, so a few range predicates let Spark skip most files.
        Keys are bucketed into ranges by age, so a late-arriving key does not widen recent ranges.
        """
        key = F.col(self.key)
        key_type = added.schema[self.key].dataType
        numeric_key = key.cast("bigint")
        age_bucket = F.floor(
            F.log1p(
                added.select(F.max(numeric_key)).scalar() - numeric_key.cast("double")
            )
        )
        # Casting a timestamp to bigint truncates fractional seconds, so pad each range by one.
        by_age = added.withColumn("age", age_bucket).groupBy("age")
        ranges = (
            by_age.agg(F.min(numeric_key) - 1, F.max(numeric_key) + 1)
            .drop("age")
            .collect()
        )
        in_range = any_of(
            key.between(*[F.lit(bound).cast(key_type) for bound in r]) for r in ranges
        )
        keys_df = added.select(key).distinct()
        return [
            semi_join(df.filter(in_range), keys_df, self.key)
            for df in (self.read(), *other_dfs)
        ]

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"


def _with_micro_batch_id(rows: DataFrame, micro_batch_id: int) -> DataFrame:
    return rows.withColumn("portion", F.lit(micro_batch_id).cast("bigint"))

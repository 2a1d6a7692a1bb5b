"""Intermediate table management for multi-step operators."""

from pyspark.sql import DataFrame, SparkSession

from perilworks.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most columns here are hashes and ranks, which don't benefit from dictionary encoding.
_FAST_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class Workspace:
    """Tables in the shared checkpoint directory that truncate lineage and survive executor loss.

    Disk usage stays bounded across steps: a step's shuffle files are deleted as soon as its table
    is written, and the table is deleted by ``discard``. Only tables written by this instance can
    be discarded.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = new_scratch_path(self._spark)
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**_FAST_PARQUET_OPTIONS).parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write``. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

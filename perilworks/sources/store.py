"""Storage for job tables and exports, with atomic multi-table commits.

Plain Parquet folders cannot update two tables atomically or replace a table that is being read.
Every write therefore goes to a new folder, and a small commit file maps each name to its folders.
An interrupted job leaves only uncommitted folders, which are invisible to readers. Nothing is ever
overwritten or deleted; ``unused_folders`` lists what a retention policy may clean up.
"""

import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.sources import files
from perilworks.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)


class Store:
    """Named tables and exports under ``root``. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._lock = threading.RLock()
        self._committing = False
        self._version = 0
        self._entries: dict[str, dict[str, Any]] = {}
        commits = files.list_names(spark, f"{self.root}/commits")
        if commits:
            self._version = int(commits[-1].removesuffix(".json"))
            self._entries = json.loads(
                files.read_text(spark, self._commit_path(self._version))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def folders(self, *names: str) -> list[str]:
        """Return the current data folders of the given tables or exports."""
        return [
            f"{self.root}/{path}"
            for name in names
            for path in self._entry(name)["folders"]
        ]

    def read(self, *names: str) -> DataFrame:
        """Read a snapshot of one or more tables with the same schema and format in one scan."""
        entry = self._entry(names[0])
        folders = self.folders(*names)
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.load(folders, entry["format"], schema)

    def read_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist."""
        return self.read(name) if name in self else default_df

    def start_from(self, name: str, initial_df: DataFrame) -> DataFrame:
        """Read the table, initializing it from ``initial_df`` if it does not exist."""
        return self.read(name) if name in self else self.replace(name, initial_df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        return self._write(name, df, append=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting the table and return only the newly stored rows."""
        return self._write(name, df, append=True)

    @contextmanager
    def export(self, name: str) -> Iterator[str]:
        """Yield a new folder for files of any format, then replace the export ``name`` with it."""
        folder = self.new_folder(name)
        yield folder
        self.publish(name, folder)

    def new_folder(self, name: str) -> str:
        """Return a unique path to write to before calling ``publish``."""
        return f"{self.root}/data/{name}-{uuid.uuid4().hex}"

    def publish(
        self,
        name: str,
        folder: str | None,
        schema: StructType | None = None,
        file_format: str = "parquet",
        append: bool = False,
    ) -> None:
        """Register ``folder`` (None for no data) as ``name``, readable as a table given a schema."""
        with self._lock, self.commit():
            existing_folders = (
                self._entries[name]["folders"] if append and name in self else []
            )
            new_folders = [folder.removeprefix(f"{self.root}/")] if folder else []
            self._entries[name] = {"folders": existing_folders + new_folders}
            if schema is not None:
                self._entries[name] |= {
                    "schema": schema.jsonValue(),
                    "format": file_format,
                }

    def marker(self, name: str, default: int) -> int:
        """Return an integer committed atomically with the tables, such as a stream's progress."""
        return self._entries[name]["value"] if name in self else default

    def set_marker(self, name: str, value: int) -> None:
        with self._lock, self.commit():
            self._entries[name] = {"folders": [], "value": value}

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit all changes in the block atomically. Nested blocks join the outer transaction."""
        if self._committing:
            yield
            return
        snapshot, self._committing = dict(self._entries), True
        try:
            yield
            path = self._commit_path(self._version + 1)
            files.create_text(self.spark, path, json.dumps(self._entries))
            self._version += 1
        except BaseException:
            self._entries = snapshot
            raise
        finally:
            self._committing = False
        changed = [
            name for name, entry in self._entries.items() if entry != snapshot.get(name)
        ]
        logger.info("committed %s to %s", ", ".join(changed) or "no change", self.root)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and interrupted jobs."""
        used = {
            path.split("/")[1]
            for entry in self._entries.values()
            for path in entry["folders"]
        }
        names = files.list_names(self.spark, f"{self.root}/data")
        return [f"{self.root}/data/{name}" for name in names if name not in used]

    def _write(self, name: str, df: DataFrame, append: bool) -> DataFrame:
        folder = self.new_folder(name)
        df.write.parquet(folder)
        self.publish(name, folder, df.schema, append=append)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise KeyError(f"nothing called {name!r} is stored in {self.root}")
        return self._entries[name]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

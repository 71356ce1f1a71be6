"""Transactional Parquet outputs that stay readable after a failed write.

Spark's ``overwrite`` deletes the old rows before the new ones exist, and its
``append`` can leave a partial batch behind. Here every write goes to a new
subdirectory and becomes visible once a numbered JSON commit file references it.
Nothing is ever deleted: subdirectories that :meth:`TransactionalTableStore.paths`
no longer returns can be expired by the storage retention policy.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termsieve.sources.files import FileSystemClient


class TransactionalTableStore:
    """A single-writer store of named tables with atomic multi-table commits.

    Pass a known :attr:`version` as ``since`` to scan forward from that commit instead of listing the commit log.
    """

    def __init__(self, spark: SparkSession, path: str, since: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystemClient(spark)
        while since and self._files.exists(self._commit_path(since + 1)):
            since += 1
        latest_commit = (
            self._commit_path(since)
            if since
            else self._files.last_match(f"{self.path}/_commits", "*.json")
        )
        empty_state = {"number": 0, "tables": {}, "notes": {}}
        self._state = (
            json.loads(self._files.read_text(latest_commit))
            if latest_commit
            else empty_state
        )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["number"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as the writer's progress."""
        return self._state["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        if name not in self:
            raise FileNotFoundError(f"{self.path} has no table {name!r}")
        return [
            f"{self.path}/{subdir}" for subdir in self._state["tables"][name]["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table from the snapshot that this instance loaded or last committed."""
        paths = self.paths(name)
        schema = StructType.fromJson(self._state["tables"][name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        forget: Collection[str] = (),
    ) -> None:
        """Commit table changes and metadata atomically. Fails if another writer has committed since this snapshot."""
        tables = {
            name: table
            for name, table in self._state["tables"].items()
            if name not in forget
        }
        for name, df in (replace or {}).items():
            tables[name] = self._write(name, df, [])
        for name, df in (append or {}).items():
            tables[name] = self._write(
                name, df, tables[name]["folders"] if name in tables else []
            )
        next_version = self.version + 1
        state = {
            "number": next_version,
            "tables": tables,
            "notes": {**self.notes, **(notes or {})},
        }
        self._files.write_text(
            self._commit_path(next_version), json.dumps(state), replace=False
        )
        self._state = state

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        self.commit(replace={name: df})
        return self.read(name)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _write(
        self, name: str, df: DataFrame, existing_subdirs: list[str]
    ) -> dict[str, Any]:
        subdir = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{subdir}")
        return {"folders": [*existing_subdirs, subdir], "schema": df.schema.jsonValue()}

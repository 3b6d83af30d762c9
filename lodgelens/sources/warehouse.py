"""Versioned Parquet tables and report files, persisted across sessions under one directory.

Overwriting a table writes a new version alongside the old one and commits it with a completion
marker. Readers use the latest committed version, so partial writes are never visible and a table
can be rebuilt from itself. Nothing is deleted: ``superseded`` lists versions that can be expired.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgelens.functions.columns import quoted
from lodgelens.operators.merging import latest_per_key
from lodgelens.sources.csv_files import write_csv
from lodgelens.sources.files import FileStore

logger = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"
_FULL = "full"
_CHANGES = "changes"
_ADDED = "added"
_MAX_CHANGE_SETS = 16


@dataclass(frozen=True)
class _OutputVersion:
    """A committed version, stored in a directory named ``<number>-<kind>-<attempt>``."""

    path: str
    number: int
    kind: str

    @classmethod
    def from_marker(cls, marker_path: str) -> _OutputVersion:
        path = marker_path.removesuffix(f"/{_COMPLETION_MARKER}")
        number, kind, _ = path.rsplit("/", 1)[1].split("-")
        return cls(path, int(number), kind)


class Warehouse:
    """Reads and writes the tables and reports under ``root``.

    ``origin`` identifies the inputs and settings of the current run. It is stored with each
    output so that ``is_current`` can tell which outputs are up to date. If ``database`` is set,
    ``write`` also registers each table as a view in that database of the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        origin: str = "",
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._origin = origin
        self._database = database
        self._files = FileStore(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        path = self._add_version(name, df.write.parquet, _FULL)
        if self._database:
            # Use a view, since replacing it switches readers to the new version atomically.
            view = f"{quoted(self._database)}.{quoted(name)}"
            query = f"SELECT * FROM parquet.{quoted(self.location(name))}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        """Idempotently insert or replace rows by key.

        Only the changed rows are written, and they are merged on read. The table is periodically
        compacted into a full version to bound read cost. A ``batch_id`` greater than all previous
        ones becomes the table's ``last_batch``.
        """
        live_versions = self._live_versions(name)
        kind = _CHANGES if 0 < len(live_versions) <= _MAX_CHANGE_SETS else _FULL
        if live_versions and kind == _FULL:
            changes_df = _merge_layers([*self._layers(live_versions), changes_df], key)
        self._add_version(name, changes_df.write.parquet, kind, key, batch_id)

    def append(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Append rows if ``batch_id`` is newer than the last committed batch. IDs start at 1."""
        if batch_id > self.last_batch(name):
            self._add_version(name, rows.write.parquet, _ADDED, number=batch_id)

    def last_batch(self, name: str) -> int:
        """Return a table's latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._versions(name)), default=0)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """Read the rows written by a single ``append``."""
        paths = (
            version.path
            for version in self._versions(name)
            if version.number == batch_id
        )
        return self.spark.read.parquet(*paths)

    def read(self, name: str) -> DataFrame:
        live_versions = self._live_versions(name)
        if not live_versions:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        change_sets = [version for version in live_versions if version.kind == _CHANGES]
        if not change_sets:
            return self.spark.read.parquet(*(version.path for version in live_versions))
        key = self._read_marker(f"{change_sets[-1].path}/{_COMPLETION_MARKER}")["key"]
        return _merge_layers(self._layers(live_versions), key)

    def location(self, name: str) -> str:
        """Return the path of a table's or CSV report's latest full version, for external tools."""
        return self._live_versions(name)[0].path

    def has_table(self, name: str) -> bool:
        return bool(self._versions(name))

    def tables(self) -> list[str]:
        marker_paths = self._files.find(self.root, f"*/*/{_COMPLETION_MARKER}")
        names = {marker_path.rsplit("/", 3)[1] for marker_path in marker_paths}
        return sorted(name for name in names if not name.endswith(".csv"))

    def register_views(self) -> None:
        """Register every table as a temporary view for use in ``spark.sql``."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def superseded(self, name: str) -> list[str]:
        """List the directories of old table versions that new readers no longer use."""
        live_versions = self._live_versions(name)
        return [
            version.path
            for version in self._versions(name)
            if version not in live_versions
        ]

    def write_json(self, file_name: str, report: Any) -> None:
        """Overwrite a report with a single indented JSON document."""
        text = json.dumps(report, indent=2, ensure_ascii=False, allow_nan=False)
        self._write_report(file_name, text + "\n")

    def read_json(self, file_name: str) -> Any:
        return json.loads(self._files.read_text(self.path(file_name)))

    def write_csv(self, file_name: str, df: DataFrame) -> None:
        """Overwrite a report with a DataFrame of any size, as CSV files in its ``location``."""
        self._add_version(file_name, partial(write_csv, df), _FULL)

    def read_csv(self, file_name: str) -> DataFrame:
        directory = self.location(file_name)
        return self.spark.read.csv(directory, header=True, multiLine=True, escape='"')

    def is_current(self, name: str) -> bool:
        """Return whether a table or report was committed with this run's inputs and settings."""
        versions = self._versions(name)
        marker_path = (
            f"{versions[-1].path}/{_COMPLETION_MARKER}"
            if versions
            else self._report_marker(name)
        )
        return self._read_marker(marker_path).get("origin") == self._origin

    def _layers(self, versions: Sequence[_OutputVersion]) -> list[DataFrame]:
        return [self.spark.read.parquet(version.path) for version in versions]

    def _add_version(
        self,
        name: str,
        write_fn: Callable[[str], None],
        kind: str,
        key: Sequence[str] = (),
        number: int | None = None,
    ) -> str:
        number = max(number or 0, self.last_batch(name) + 1)
        path = f"{self.path(name)}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        metadata = {"origin": self._origin, "key": list(key)}
        self._files.write_text(f"{path}/{_COMPLETION_MARKER}", json.dumps(metadata))
        logger.info("Stored %s in %s", name, path)
        return path

    def _versions(self, name: str) -> list[_OutputVersion]:
        return list(
            map(
                _OutputVersion.from_marker,
                self._files.find(self.path(name), f"*/{_COMPLETION_MARKER}"),
            )
        )

    def _live_versions(self, name: str) -> list[_OutputVersion]:
        """Return the latest full version and any subsequent change sets or appends."""
        versions = self._versions(name)
        full_indices = [
            index for index, version in enumerate(versions) if version.kind == _FULL
        ]
        return versions[full_indices[-1] :] if full_indices else versions

    def _write_report(self, file_name: str, text: str) -> None:
        marker_path = self._report_marker(file_name)
        self._files.write_text(marker_path, "")
        self._files.write_text(self.path(file_name), text)
        self._files.write_text(marker_path, json.dumps({"origin": self._origin}))
        logger.info("Wrote %s", self.path(file_name))

    def _report_marker(self, file_name: str) -> str:
        return self.path(f"_reports/{file_name}")

    def _read_marker(self, path: str) -> dict[str, Any]:
        text = self._files.read_text(path) if self._files.exists(path) else ""
        return json.loads(text or "{}")


def _merge_layers(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Apply the latest change per key to the base layer, which is filtered but not deduplicated."""
    base_df, *change_dfs = layers
    indexed_dfs = (
        df.withColumn("_layer", lit(index)) for index, df in enumerate(change_dfs)
    )
    changes_df = reduce(DataFrame.unionByName, indexed_dfs)
    latest_df = latest_per_key(changes_df, key, ["_layer"]).drop("_layer")
    join_condition = [base_df[name].eqNullSafe(changes_df[name]) for name in key]
    return base_df.join(changes_df, join_condition, "left_anti").unionByName(latest_df)

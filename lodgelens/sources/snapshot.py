"""Read a market's inputs from Parquet tables or the crawl's raw CSV and GeoJSON files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodgelens.sources.csv_files import parse_csv_contents, read_csv
from lodgelens.sources.files import FileStore
from lodgelens.sources.geojson import parse_features, read_geojson_files
from lodgelens.sources.schemas import DATASETS, Dataset
from lodgelens.sources.warehouse import Warehouse

_CSV_SUFFIXES = (".csv", ".csv.gz")
_GEOJSON_SUFFIXES = (".geojson", ".json")
# Below this size, repartitioning the deliveries table is not worth the shuffle.
_SMALL_TABLE_BYTES = 2**20

# Candidate file names for each input, in order of preference.
_FILE_NAMES = {
    dataset.name: (
        f"{dataset.table}.parquet",
        *(dataset.name + suffix for suffix in _CSV_SUFFIXES),
        dataset.raw_table,
    )
    for dataset in DATASETS
} | {
    "boundaries": ("boundary_files.parquet", "neighbourhoods.geojson"),
    "deliveries": ("export_files.parquet",),
}


def is_csv(path: str) -> bool:
    return path.endswith(_CSV_SUFFIXES)


class Snapshot:
    """Locates and reads the inputs in ``folder``; ``paths`` overrides individual locations.

    An input may be a file, a directory or a warehouse table. A warehouse with ingested exports can
    therefore serve as the input directory, which avoids parsing the CSV again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._paths = paths or {}
        self._files = FileStore(spark)
        self._tables: dict[str, DataFrame] = {}
        if unknown_inputs := self._paths.keys() - _FILE_NAMES.keys():
            raise ValueError(
                f"paths may name {list(_FILE_NAMES)}, not {sorted(unknown_inputs)}"
            )

    def path(self, name: str) -> str:
        """Resolve an input's path, raising ``FileNotFoundError`` if it does not exist."""
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(
                f"found no {name} at {' or '.join(self._candidates(name))}"
            )
        return path

    def table(self, dataset: Dataset) -> DataFrame:
        """Return the dataset as a typed DataFrame, without cleaning it."""
        if dataset.name not in self._tables:
            path = self.path(dataset.name)
            df = (
                read_csv(self.spark, path, dataset)
                if is_csv(path)
                else self._read_stored(path)
            )
            self._tables[dataset.name] = df
        return self._tables[dataset.name]

    def is_parquet_folder(self, dataset: Dataset) -> bool:
        """Return whether the dataset is a plain Parquet directory that can receive new files."""
        path = self.path(dataset.name)
        return (
            not is_csv(path)
            and self._files.is_folder(path)
            and not self._warehouse_of(path)
        )

    def delivered_files(self) -> DataFrame:
        """Return the deliveries table, which holds one CSV file per row."""
        if "deliveries" not in self._tables:
            self._tables["deliveries"] = self._read_stored(self.path("deliveries"))
        return self._tables["deliveries"]

    def is_lumped(self) -> bool:
        """Return whether deliveries have fewer files than cores and enough data to repartition."""
        if (
            len(self.delivered_files().inputFiles())
            >= self.spark.sparkContext.defaultParallelism
        ):
            return False
        return self._files.size(self.path("deliveries")) > _SMALL_TABLE_BYTES

    def deliveries(self, dataset: Dataset, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the dataset's records from the deliveries table in a single scan."""
        files_df = self.delivered_files().filter(col("dataset") == dataset.name)
        return parse_csv_contents(files_df, dataset, keep, spread=self.is_lumped())

    def exports(self, dataset: Dataset) -> DataFrame:
        """Read the dataset from its CSV files, falling back to the deliveries table."""
        path = self._find(dataset.name)
        return (
            self.table(dataset) if path and is_csv(path) else self.deliveries(dataset)
        )

    def boundaries(self) -> DataFrame:
        """Read one row per boundary feature from GeoJSON files or a table of their contents."""
        path = self.path("boundaries")
        if path.endswith(_GEOJSON_SUFFIXES):
            return parse_features(read_geojson_files(self.spark, path), "neighbourhood")
        return parse_features(self._read_stored(path), "neighbourhood")

    def fingerprint(self) -> list[tuple[str, str]]:
        """Return each available dataset's path and metadata fingerprint for change detection."""
        paths = filter(None, (self._find(dataset.name) for dataset in DATASETS))
        return [(path, self._files.stamp(path)) for path in paths]

    def _candidates(self, name: str) -> list[str]:
        if name in self._paths:
            return [self._paths[name].rstrip("/")]
        return [f"{self.folder}/{file_name}" for file_name in _FILE_NAMES[name]]

    def _find(self, name: str) -> str | None:
        return next(filter(self._files.exists, self._candidates(name)), None)

    def _read_stored(self, path: str) -> DataFrame:
        if warehouse := self._warehouse_of(path):
            return warehouse.read(path.rpartition("/")[2])
        return self.spark.read.parquet(path)

    def _warehouse_of(self, path: str) -> Warehouse | None:
        """Return the parent warehouse if ``path`` is a warehouse table, otherwise ``None``."""
        if path.endswith(".parquet"):
            return None
        root, _, table_name = path.rpartition("/")
        warehouse = Warehouse(self.spark, root or ".")
        return warehouse if warehouse.has_table(table_name) else None

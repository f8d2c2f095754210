"""Read access to bronze, silver and gold for reports, checks and models.

Each of those takes a ``data_dir``. If it is the root of a lakehouse, the stored tables are read.
If it is a raw Parquet extract, the same rows are derived on the fly.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.files import Folder
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import project
from shopstrata.plans.gold import GOLD_MODELS
from shopstrata.plans.silver import get_dedup_candidates, clean_table
from shopstrata.runtime import materialize
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import SOURCES


class Layers(ABC):
    """Interface for reading bronze, silver and gold tables by name."""

    @abstractmethod
    def bronze(self, name: str) -> DataFrame:
        """Return the declared columns of a source as strings."""

    @abstractmethod
    def silver(self, name: str) -> DataFrame:
        """Return a cleaned silver table."""

    @abstractmethod
    def silver_by(self, name: str, column: str) -> DataFrame:
        """Deduplicate a silver table by its first key column, keeping the smallest row per value."""

    @abstractmethod
    def gold(self, name: str) -> DataFrame:
        """Return a dimension or fact table."""

    @abstractmethod
    def gold_to_reread(self, name: str, columns: Iterable[str]) -> DataFrame:
        """Return the given columns of a gold table in a form that is cheap to read repeatedly."""


class StoredLayers(Layers):
    """Layers read from the lakehouse tables written by a refresh."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake

    def bronze(self, name: str) -> DataFrame:
        return project(self._lake.read("bronze", name), *SOURCES[name].columns)

    def silver(self, name: str) -> DataFrame:
        return self._lake.read("silver", name)

    def silver_by(self, name: str, column: str) -> DataFrame:
        return deduplicate_by_key(
            project(self.silver(name), *SOURCES[name].columns), [column]
        )

    def gold(self, name: str) -> DataFrame:
        return self._lake.read("gold", name)

    def gold_to_reread(self, name: str, columns: Iterable[str]) -> DataFrame:
        return project(self.gold(name), *columns)


class DerivedLayers(Layers):
    """Layers computed on the fly from a raw extract."""

    def __init__(self, extract: Extract):
        self._extract = extract

    def bronze(self, name: str) -> DataFrame:
        return self._extract.declared(name)

    def silver(self, name: str) -> DataFrame:
        return clean_table(self.bronze, name)

    def silver_by(self, name: str, column: str) -> DataFrame:
        # Cleaning always keeps the smallest candidate, so deduplicate only once to save a shuffle.
        return deduplicate_by_key(get_dedup_candidates(self.bronze, name), [column])

    def gold(self, name: str) -> DataFrame:
        return GOLD_MODELS[name].rows(self.silver)

    def gold_to_reread(self, name: str, columns: Iterable[str]) -> DataFrame:
        return materialize(project(self.gold(name), *columns))


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return stored layers for a lakehouse root, or derived layers for a raw Parquet extract."""
    if Folder(spark, data_dir).exists("silver"):
        return StoredLayers(Lakehouse(spark, data_dir))
    return DerivedLayers(Extract(spark, data_dir))

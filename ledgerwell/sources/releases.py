"""Releases: several tables that become current together.

Each table of a release is written as a version of its own, which no reader
looks at yet. The release takes effect when its manifest, itself a published
table, is committed: one row per table with its row count and location.
Readers go through the newest committed manifest, so they see all tables of
one release or all of the one before, never a mixture. A run that fails or is
stopped leaves no manifest, and the previous release stays current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwell.sources.tables import delete_version, new_version_id, publish_table, read_published

MANIFEST_SCHEMA = "table_name string, row_count long, location string"


class Release:
    """A release in the making, used as a context manager::

        with Release(spark, folder) as release:
            cleaned = release.write("cleaned", df)
            release.write("totals", totals_of(cleaned))

    Leaving the block normally commits the tables written in it. An error
    removes the versions that this block wrote.
    """

    def __init__(self, spark: SparkSession, release_dir: str):
        self._spark = spark
        self._dir = release_dir.rstrip("/")
        self._version = new_version_id()
        self._written: list[tuple[str, int, str]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a table of the release and returns it read back, so tables
        derived from it start from its files."""
        path = publish_table(df, f"{self._dir}/{name}", self._version)
        written = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((name, written.count(), path))
        return written

    def __enter__(self) -> Release:
        return self

    def __exit__(self, error_type, error, trace) -> None:
        if error_type is None:
            manifest = self._spark.createDataFrame(self._written, MANIFEST_SCHEMA).coalesce(1)
            publish_table(manifest, f"{self._dir}/manifest", self._version)
            return
        for _, _, path in self._written:
            delete_version(self._spark, path)


def released_tables(spark: SparkSession, release_dir: str) -> DataFrame:
    """The manifest of the current release: ``table_name``, ``row_count`` and
    ``location`` of each of its tables."""
    return read_published(spark, f"{release_dir.rstrip('/')}/manifest", MANIFEST_SCHEMA)


def read_released(spark: SparkSession, release_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the current release."""
    found = released_tables(spark, release_dir).where(f"table_name = '{name}'").first()
    if found is None:
        raise FileNotFoundError(f"no table {name} in the current release under {release_dir}")
    return spark.read.parquet(found.location)

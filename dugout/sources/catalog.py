"""The release catalog: releases, the files of each release, and stored objects.

* ``releases``       one row per published snapshot of a source
* ``release_files``  one row per release, table and partition, with the declared schema
* ``stored_objects`` a listing of the object store (path, size, checksum, schema found)

All catalog operators take these as DataFrames, so they work the same over
66 releases or 66,000.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RELEASES_DDL = (
    "source string, tag string, version string, schema_version bigint, built_at timestamp, "
    "withdrawn boolean, license string, attribution string"
)
RELEASE_FILES_DDL = (
    "source string, tag string, table_name string, `partition` string, path string, sha256 string, "
    "fingerprint string, `rows` bigint, bytes bigint, min_year int, max_year int, season_column string, "
    "primary_key array<string>, columns array<struct<name:string,type:string>>, written_at timestamp"
)
STORED_OBJECTS_DDL = (
    "path string, bytes bigint, sha256 string, modified_at timestamp, "
    "columns array<struct<name:string,type:string>>"
)


@dataclass
class Catalog:
    """The three catalog tables as DataFrames."""

    releases: DataFrame
    files: DataFrame
    stored: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, releases: str, release_files: str, stored_objects: str) -> "Catalog":
        """Read the catalog tables from Parquet with their declared schemas."""
        return cls(
            spark.read.schema(StructType.fromDDL(RELEASES_DDL)).parquet(releases),
            spark.read.schema(StructType.fromDDL(RELEASE_FILES_DDL)).parquet(release_files),
            spark.read.schema(StructType.fromDDL(STORED_OBJECTS_DDL)).parquet(stored_objects),
        )

    @classmethod
    def folder(cls, spark: SparkSession, root: str) -> "Catalog":
        """Catalog tables stored as ``releases``, ``release_files`` and ``stored_objects`` Parquet under root."""
        root = root.rstrip("/")
        return cls.read(
            spark, f"{root}/releases.parquet", f"{root}/release_files.parquet", f"{root}/stored_objects.parquet"
        )

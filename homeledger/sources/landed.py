"""Read landed source tables by logical name and validate them against their declared schemas."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from homeledger.session import prepare_session
from homeledger.sources import files
from homeledger.sources.schemas import SCHEMAS, to_ddl

CATALOG_PREFIX = "table:"

# Maximum input size per micro-batch, regardless of backlog size.
BATCH_BYTES = 64 * 2**30

# SQL cast templates, keyed by (type inferred by the loader, declared type).
_TYPE_CASTS = {
    ("int", "bigint"): "bigint({})",
    ("int", "double"): "double({})",
    ("bigint", "double"): "double({})",
    ("timestamp_ntz", "timestamp"): "timestamp(string({}) || 'Z')",
}
# IDs are only used as strings, so string input is also accepted.
_ID_COLUMNS = (
    "property_code",
    "property_code_1",
    "property_code_2",
    "duplicate_group_id",
)


class SourceSchemaError(ValueError):
    """Raised when a declared source column is missing or has an incompatible type."""


class Sources:
    """Reader for sources located at a Parquet file or folder, or a catalog ``table:<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        files_per_batch: int | None = None,
    ):
        prepare_session(spark)
        self.spark = spark
        self.locations = dict(locations)
        self.files_per_batch = files_per_batch

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create a reader for sources stored at ``<folder>/<name>.parquet``."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in SCHEMAS})

    def read(self, name: str) -> DataFrame:
        """Read a source's declared columns, ignoring extra columns and raising on missing ones."""
        location = self.locations[name]
        if location.startswith(CATALOG_PREFIX):
            return _conform_to_schema(
                name, self.spark.table(location.removeprefix(CATALOG_PREFIX))
            )
        return _conform_to_schema(name, self._files(name))

    def stream(self, name: str) -> DataFrame:
        """Read a source as a file stream, with the same schema validation as ``read``."""
        location = self.locations[name]
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if location.startswith(CATALOG_PREFIX):
            return _conform_to_schema(
                name, reader.table(location.removeprefix(CATALOG_PREFIX))
            )

        schema = (
            self._files(name).schema if self.has_landed(name) else to_ddl(SCHEMAS[name])
        )
        reader = reader.schema(schema)
        if files.is_file(self.spark, location):
            # File streams require a folder or glob, so convert the single file path to a glob.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        return _conform_to_schema(name, reader.parquet(location))

    def has_landed(self, name: str) -> bool:
        """Return False if the source is a folder with no data files yet."""
        path = self.locations[name]
        return path.startswith(CATALOG_PREFIX) or not files.is_empty_folder(
            self.spark, path
        )

    def _files(self, name: str) -> DataFrame:
        """Read with schema inference; the declared schema would mask missing columns as nulls."""
        df = self.spark.read.parquet(self.locations[name])
        if set(df.columns) >= SCHEMAS[name].keys():
            return df
        # The file Spark sampled may predate a column, so merge all file schemas before failing.
        return self.spark.read.parquet(self.locations[name], mergeSchema=True)


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    actual_types = dict(df.dtypes)
    select_exprs, errors = [], []
    for column, expected_type in SCHEMAS[name].items():
        actual_type = actual_types.get(column, "missing")
        if actual_type == expected_type or (
            actual_type == "string" and column in _ID_COLUMNS
        ):
            select_exprs.append(column)
        elif cast_template := _TYPE_CASTS.get((actual_type, expected_type)):
            select_exprs.append(f"{cast_template.format(column)} AS {column}")
        else:
            errors.append(f"{column} is {actual_type}, expected {expected_type}")
    if errors:
        raise SourceSchemaError(f"Source {name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)

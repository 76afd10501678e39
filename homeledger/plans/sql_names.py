"""Spark catalog views that expose the warehouse's tables to SQL."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from homeledger.plans.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from homeledger.sources.stored import StoredTable

_PATH_PROPERTY = "homeledger.path"


@dataclass(frozen=True)
class CatalogView:
    """A permanent view, with SQL comments, over exactly the files of one stored table version.

    The view is replaced only once the next version is fully written, so an interrupted run leaves
    it pointing at either the old version or the new one.
    """

    layer: str
    name: str

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def register(self, table: StoredTable) -> None:
        """Create or replace the view over the table's current version."""
        schema = table.read().schema
        columns = ", ".join(map(_column_definition_sql, schema.names))
        table.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.layer}")
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {self} ({columns})"
            f" COMMENT {_quote_literal(TABLE_DESCRIPTIONS[self.name])}"
            f" TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(table.path)})"
            f" AS {_build_current_version_query(table, schema)}"
        )

    def follow(self, table: StoredTable) -> None:
        """Re-register the view if it already points at this table, not another warehouse's."""
        if table.spark.catalog.tableExists(str(self)):
            properties = dict(table.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())
            if properties.get(_PATH_PROPERTY) == table.path:
                self.register(table)


def _build_current_version_query(table: StoredTable, schema: StructType) -> str:
    """Build a UNION ALL query with one SELECT per write directory in the current version."""
    partitions = defaultdict(list)
    for folder in table.version().folders:
        partitions[folder.partition("/")[0]].append(
            _quote_literal(folder.rpartition("=")[2])
        )

    def build_select(write_dir: str) -> str:
        relation = f"parquet.{_quote_identifier(f'{table.path}/{write_dir}')}"
        existing_columns = table.spark.sql(f"SELECT * FROM {relation}").columns
        partition_filter = (
            f"{table.partition_by} IN ({', '.join(partitions[write_dir])})"
        )
        columns = ", ".join(
            _cast_column_sql(field, field.name in existing_columns) for field in schema
        )
        return f"SELECT {columns} FROM {relation} WHERE {partition_filter if table.partition_by else 'true'}"

    empty_query = f"SELECT {', '.join(_cast_column_sql(field, False) for field in schema)} WHERE false"
    return " UNION ALL ".join(map(build_select, partitions)) or empty_query


def _cast_column_sql(field: StructField, column_exists: bool) -> str:
    name = _quote_identifier(field.name)
    return f"CAST({name if column_exists else 'NULL'} AS {field.dataType.simpleString()}) AS {name}"


def _column_definition_sql(name: str) -> str:
    description = COLUMN_DESCRIPTIONS.get(name)
    return (
        f"{_quote_identifier(name)} COMMENT {_quote_literal(description)}"
        if description
        else _quote_identifier(name)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

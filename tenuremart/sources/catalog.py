"""Register warehouse tables and views, with their descriptions, in the Spark catalog."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tenuremart.session import create_small_dataframe
from tenuremart.sources.files import HadoopFileSystem
from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Warehouse


class Catalog:
    """Spark catalog wrapper with one database per layer, named `<namespace>_<layer>`.

    The default namespace is derived from the root path to avoid collisions between warehouses.
    Tables are external, so registering or dropping them does not affect their data files.
    """

    def __init__(self, warehouse: Warehouse, namespace: str | None = None):
        # Qualify the path, since the catalog resolves relative locations against its own directory.
        root = HadoopFileSystem(warehouse.spark, warehouse.root).qualified(
            warehouse.root
        )
        self._spark = warehouse.spark
        self._warehouse = Warehouse(warehouse.spark, root)
        digest = hashlib.sha256(root.encode()).hexdigest()[:12]
        self.namespace = namespace or f"tenuremart_{digest}"
        if not self.namespace.isidentifier():
            raise ValueError(f"{self.namespace!r} cannot be part of a database name.")

    def name_of(self, relation: Relation) -> str:
        """Return the relation's qualified SQL name."""
        return f"{self.namespace}_{relation.layer}.{relation.name}"

    def read(self, relation: Relation) -> DataFrame:
        """Read a registered table or view."""
        return self._spark.table(self.name_of(relation))

    def publish_table(self, relation: Relation) -> None:
        """Register an existing table. Subsequent writes keep the catalog entry up to date.

        The entry is recreated only if the relation's definition or location has changed.
        """
        name = self._prepare(relation)
        table = self._warehouse[relation].require()
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()} {_comment_clause(column)}"
            for column in relation.schema
        )
        # Disable partition discovery to hide partition columns that are not in the schema.
        layout_clause = "OPTIONS (recursiveFileLookup true)"
        if relation.is_daily:
            layout_clause = f"PARTITIONED BY ({relation.partitioning.name})"
        definition = (
            f"({columns}) USING parquet {layout_clause} "
            f"COMMENT {_quote_sql_string(relation.description)} LOCATION {_quote_sql_string(table.path)}"
        )
        digest = hashlib.sha256(definition.encode()).hexdigest()
        if self._spark.catalog.tableExists(name):
            if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table, so it is kept."
                )
            if (
                self._spark.sql(f"SHOW TBLPROPERTIES {name} (definition)").first().value
                != digest
            ):
                self._spark.sql(f"DROP TABLE {name}")
        properties = f"TBLPROPERTIES (definition '{digest}')"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition} {properties}")
        table.keep_published(name)

    def publish_view(self, relation: Relation, query: str, **inputs: Relation) -> None:
        """Create or replace a view. Query `{placeholders}` resolve to the registered `inputs`."""
        name = self._prepare(relation)
        columns = ", ".join(
            f"{column.name} {_comment_clause(column)}" for column in relation.schema
        )
        view_sql = query.format(
            **{alias: self.name_of(source) for alias, source in inputs.items()}
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns}) "
            f"COMMENT {_quote_sql_string(relation.description)} AS {view_sql}"
        )

    def describe(self, relation: Relation) -> DataFrame:
        """Return one row of catalog metadata per column, with the relation's row count."""
        name = self.name_of(relation)
        table = self._spark.catalog.getTable(name)
        columns_df = create_small_dataframe(
            self._spark,
            [
                (
                    table.name,
                    column.name,
                    column.dataType,
                    table.description,
                    column.description,
                )
                for column in self._spark.catalog.listColumns(name)
            ],
            "relation_name string, column_name string, data_type string, "
            "table_description string, column_description string",
        )
        return columns_df.withColumn(
            "row_count", self.read(relation).agg(F.count("*")).scalar()
        )

    def _prepare(self, relation: Relation) -> str:
        location = _quote_sql_string(f"{self._warehouse.root}/{relation.layer}")
        database = f"{self.namespace}_{relation.layer}"
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        return self.name_of(relation)


def _comment_clause(column: StructField) -> str:
    return f"COMMENT {_quote_sql_string(column.metadata.get('comment', ''))}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

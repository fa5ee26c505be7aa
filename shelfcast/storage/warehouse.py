"""Full-refresh tables registered in the session catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.storage import files, revisions

RAW_TRANSACTIONS = "raw.transactions"
DIM_PRODUCT = "marts.dim_product"
FCT_DAILY_SALES = "marts.fct_daily_sales"
FCT_ALL_DAILY_SALES = "marts.fct_all_daily_sales"
REJECTED_LINES = "quarantine.rejected_lines"
STG_TRANSACTIONS = "staging.stg_transactions"

# Temporary view over the session's most recently staged lines.
STAGING_VIEW = "stg_transactions"


class Warehouse:
    """Parquet tables under one folder: ``raw.transactions`` lives in ``<root>/raw/transactions``.

    In the catalog each namespace gets ``catalog_prefix`` in front. By default that is derived
    from the folder, so two warehouses never replace each other's tables. Pass ``""`` for the
    plain names.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        if catalog_prefix is None:
            catalog_prefix = (
                f"shelfcast_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"
            )
        self.catalog_prefix = catalog_prefix

    def catalog_name(self, table: str) -> str:
        """Return the table's prefixed catalog name, for use in SQL."""
        return self.catalog_prefix + table

    def location(self, table: str) -> str:
        """Return the directory that contains the table's revisions."""
        return f"{self.root}/{table.replace('.', '/')}"

    def revision(self, table: str) -> str:
        """Return the path of the table's current revision, which later writes do not modify."""
        return revisions.current_path(self.spark, self.location(table))

    def has(self, table: str) -> bool:
        """Return whether the table has a committed revision."""
        return bool(revisions.list_complete(self.spark, self.location(table)))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored table.

        The catalog is updated only after the write, so a failed write changes nothing. Unless the
        schema changes, the update is atomic and the table stays available to readers.
        """
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        is_registered = catalog.tableExists(name)
        if is_registered and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not this warehouse's table; use another catalog prefix"
            )
        stored_df = revisions.write_parquet(rows, self.location(table))
        if is_registered and self.spark.table(name).dtypes == stored_df.dtypes:
            location = _quote_path(self.revision(table))
            self.spark.sql(f"ALTER TABLE IDENTIFIER(?) SET LOCATION {location}", [name])
            return self.spark.table(name)
        if is_registered:
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [name])
        return self._register(table, stored_df.schema)

    def read(self, table: str) -> DataFrame:
        """Read a table, re-registering it if needed when an earlier session wrote it."""
        stored_df = self.spark.read.parquet(self.revision(table))
        if not self.spark.catalog.tableExists(self.catalog_name(table)):
            self._register(table, stored_df.schema)
        return stored_df

    def define_view(self, view: str, statement: str) -> DataFrame:
        """Persist a SQL view definition in the warehouse and register it in the catalog."""
        revision_dir = revisions.next_path(self.spark, self.location(view))
        files.write_json(
            self.spark, f"{revision_dir}/view.json", {"statement": statement}
        )
        revisions.mark_complete(self.spark, revision_dir)
        return self.read_view(view)

    def read_view(self, view: str) -> DataFrame:
        """Recreate and return a view from its latest definition, whichever session saved it."""
        statement = files.read_json(self.spark, f"{self.revision(view)}/view.json")[
            "statement"
        ]
        name = ".".join(f"`{part}`" for part in self.catalog_name(view).split("."))
        self._create_namespace(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
        return self.spark.table(name)

    def _register(self, table: str, schema: StructType) -> DataFrame:
        self._create_namespace(table)
        name = self.catalog_name(table)
        return self.spark.catalog.createTable(
            name, self.revision(table), "parquet", schema
        )

    def _create_namespace(self, table: str) -> None:
        namespace = table.partition(".")[0]
        name = self.catalog_name(namespace)
        location = _quote_path(self.location(namespace))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {location}")


def _quote_path(path: str) -> str:
    return "'" + path.replace("'", "\\'") + "'"


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as a temporary view and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)

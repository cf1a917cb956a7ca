"""Register a warehouse as a database in the Spark catalog so other sessions can query it by name.

Tables are external, so dropping them deletes no data. Sessions in the same application always share a
catalog; sharing across applications requires a metastore.
"""

import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder

_ROOT_PROPERTY = "tillhouse.root"
_DATABASES = "databases"


class InvalidDatabaseError(ValueError):
    """Raised when a database name is invalid, or an existing database or table does not belong to a warehouse."""


def get_warehouse_root(spark: SparkSession, database: str) -> str | None:
    """Return the root path of the warehouse registered as `database`, or None if there is none."""
    if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
        raise InvalidDatabaseError(
            f"{database!r} is no database name; use letters, digits and underscores"
        )
    if not spark.catalog.databaseExists(database):
        return None
    properties = dict(
        spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()
    ).get("Properties", "")
    root_match = re.search(rf"\({_ROOT_PROPERTY},([^)]*)\)", properties)
    return root_match and unquote(root_match[1])


def list_databases(spark: SparkSession, root: Folder) -> list[str]:
    """List the databases in this session's catalog that point to the warehouse at `root`."""
    names = (path.rpartition("/")[2] for path in root.subfolders(_DATABASES))
    return [
        name for name in names if get_warehouse_root(spark, name) == root.qualified("")
    ]


def reset_database(spark: SparkSession, database: str, root: Folder) -> None:
    """Create or empty `database` and point it to the warehouse at `root`. Fail if it is a non-warehouse database.

    Existing tables and views are dropped individually because DROP DATABASE would delete the database folder.
    """
    if get_warehouse_root(spark, database):
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                _drop_entry(spark, f"`{database}`.`{table.name}`")
    elif spark.catalog.databaseExists(database):
        raise InvalidDatabaseError(
            f"the database {database!r} is not a shared warehouse, and will not be reset"
        )
    root.make_folder(f"{_DATABASES}/{database}")
    location = _sql_literal(root.qualified(f"{_DATABASES}/{database}"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
    spark.sql(
        f"ALTER DATABASE `{database}` SET PROPERTIES ('{_ROOT_PROPERTY}' = '{quote(root.qualified(''))}')"
    )


def update_tables(
    spark: SparkSession, database: str, root: Folder, old_tables: dict, new_tables: dict
) -> None:
    """Sync the catalog entries in `database` with the changes from `old_tables` to `new_tables`."""
    for name in old_tables.keys() | new_tables.keys():
        old = old_tables.get(name)
        new = new_tables.get(name)
        qualified_name = f"`{database}`.`{name}`"
        if old == new:
            continue
        if (
            old
            and new
            and (old["folder"], old["schema"]) == (new["folder"], new["schema"])
        ):
            spark.catalog.refreshTable(qualified_name)
        else:
            _drop_entry(spark, qualified_name)
            if new:
                _create_table(spark, qualified_name, root, new)
        if new and new["partition_by"]:
            spark.catalog.recoverPartitions(qualified_name)


def _drop_entry(spark: SparkSession, qualified_name: str) -> None:
    table_type = (
        spark.catalog.getTable(qualified_name).tableType
        if spark.catalog.tableExists(qualified_name)
        else None
    )
    if table_type == "MANAGED":
        raise InvalidDatabaseError(
            f"{qualified_name} is not a table of the warehouse; dropping it would delete its data"
        )
    if table_type:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )


def _create_table(
    spark: SparkSession, qualified_name: str, root: Folder, table: dict
) -> None:
    root.make_folder(table["folder"])
    columns_ddl = StructType.fromJson(table["schema"]).toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({table['partition_by']})" if table["partition_by"] else ""
    )
    location = _sql_literal(root.qualified(table["folder"]))
    spark.sql(
        f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"

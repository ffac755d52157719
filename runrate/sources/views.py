"""Expose warehouse tables to Spark SQL as ``layer.name``, using databases and views in the session catalog."""

from collections.abc import Collection

from runrate.sources.warehouse import Table, Warehouse


def register_table_view(
    table: Table, layer: str, name: str, excluded_columns: Collection[str] = ()
) -> None:
    """Create or replace the view ``layer.name`` over the table's current files. Call again after the table changes."""
    snapshot = table.current()
    # Schema evolution only adds columns. If the oldest files have them all, skip mergeSchema, which reads every footer.
    oldest_columns = (
        table.spark.read.parquet(snapshot.paths()[0]).columns
        if snapshot.folders
        else []
    )
    merge_schema = len(oldest_columns) < len(snapshot.columns)
    file_columns = snapshot.columns_in_files() if merge_schema else oldest_columns
    select_list = ", ".join(
        (
            f"`{column}`"
            if column in file_columns
            else f"CAST(NULL AS {dtype}) AS `{column}`"
        )
        for column, dtype in snapshot.columns.items()
        if column not in excluded_columns
    )
    path_glob = f"{table.path}/{{{','.join(snapshot.folders)}}}"
    source = (
        f"FROM parquet.`{path_glob}` WITH (mergeSchema = {merge_schema})"
        if snapshot.folders
        else "WHERE false"
    )
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {select_list} {source}"
    )


def register_layer_views(warehouse: Warehouse, *layers: str) -> None:
    """Register each table in the given layers as the view ``layer.name`` and as an unqualified temp view."""
    for layer in layers:
        for table in warehouse.tables_in(layer):
            register_table_view(table, layer, table.name)
            table.read().createOrReplaceTempView(table.name)

"""Find superseded warehouse data that is eligible for cleanup."""

from pyspark.sql import DataFrame, SparkSession

from navforge.sources.files import list_subfolders
from navforge.sources.warehouse import CHECKPOINTS, PENDING, PREVIOUS, Warehouse


def list_superseded_folders(spark: SparkSession, output: str) -> DataFrame:
    """List the folders under ``output`` that later writes have replaced, for a retention policy to expire."""
    warehouse = Warehouse(spark, output)
    previous_root = f"{warehouse.root}/{PREVIOUS}"

    def list_tables(root: str) -> list[tuple[str, str]]:
        layers = [
            layer
            for layer in list_subfolders(spark, root)
            if layer not in (CHECKPOINTS, PENDING, PREVIOUS)
        ]
        return [
            (layer, name)
            for layer in layers
            for name in list_subfolders(spark, f"{root}/{layer}")
        ]

    folders = [
        (*table, folder)
        for table in list_tables(warehouse.root)
        for folder in warehouse.table(*table).superseded()
    ]
    for layer, name in list_tables(previous_root):
        versions_dir, current_path = (
            f"{previous_root}/{layer}/{name}",
            warehouse.current_folder(layer, name),
        )
        paths = [
            f"{versions_dir}/{version}"
            for version in list_subfolders(spark, versions_dir)
        ]
        folders += [(layer, name, path) for path in paths if path != current_path]
    return spark.createDataFrame(folders, "layer string, name string, folder string")

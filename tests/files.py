"""Helpers for inspecting a table's data files and injecting write failures."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_crash_hook(relation: Relation) -> Callable[[Relation, DataFrame], DataFrame]:
    """Return an `on_write` hook that raises `SimulatedCrash` while `relation` is being written."""

    def hook(current_relation: Relation, df: DataFrame) -> DataFrame:
        if current_relation is relation:
            raise SimulatedCrash(relation.name)
        return df

    return hook


def list_data_files(table: Table) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition. Every write produces new file names."""
    return {
        partition_dir.name.split("=")[1]: {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in Path(table.path).glob("*=*")
    }


def get_rewritten_partitions(table: Table, before: dict[str, set[str]]) -> list[str]:
    """Return the partitions whose files differ from an earlier `list_data_files` snapshot."""
    after = list_data_files(table)
    return sorted(
        name for name in after | before if after.get(name) != before.get(name)
    )

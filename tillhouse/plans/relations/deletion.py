"""Cascading deletes across the shop tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.model import CATEGORIES, DEPENDENCY_LEVELS, SHOP_TABLES, Table
from tillhouse.operators.keys import flag_matches, union_all
from tillhouse.sources.stores import Store
from tillhouse.workspace import pin, run_concurrently


def detach_children(categories: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Drop the deleted categories, promote their children to roots and flag those children as ``detached``.

    ``deleted_ids`` must have a single column. Unknown ids are ignored.
    """
    requested_ids = deleted_ids.toDF("category_id").distinct()
    matched_ids = categories.select("category_id").join(
        requested_ids, "category_id", "left_semi"
    )
    remaining_df = categories.join(matched_ids, "category_id", "left_anti")
    return flag_matches(
        remaining_df, "parent_category_id", matched_ids, "detached"
    ).selectExpr(
        "category_id",
        "name",
        "IF(detached, NULL, parent_category_id) AS parent_category_id",
        "detached",
    )


def delete_cascading(store: Store, requests: DataFrame, target: Store) -> DataFrame:
    """Write the shop tables to ``target`` without the requested rows and their dependants; return the deleted ids.

    Requests identify rows by their tables' id columns. Deletes cascade along every foreign key
    except from a category to its subcategories, which become roots instead. ``store`` is not
    modified, so a failed run loses no data.
    """
    store.require_apart_from(target)
    removed: dict[str, DataFrame] = {}
    for level in DEPENDENCY_LEVELS:
        ids_per_table = run_concurrently(
            store.spark,
            partial(_find_ids_to_delete, store, requests, dict(removed)),
            level,
        )
        removed.update({table.name: ids for table, ids in zip(level, ids_per_table)})

    def apply_deletes(table: Table) -> DataFrame:
        df = store.read(table)
        deleted_ids = removed[table.name].select(table.id)
        return (
            detach_children(df, deleted_ids)
            if table is CATEGORIES
            else df.join(deleted_ids, table.id, "left_anti")
        )

    target.overwrite_all(SHOP_TABLES, apply_deletes)
    return union_all(
        removed[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS row_id", "requested"
        )
        for table in SHOP_TABLES
    )


def _find_ids_to_delete(
    store: Store, requests: DataFrame, removed: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Return the ids of rows that are ``requested`` or reference a deleted parent. Only key columns are read."""
    df = store.read(table)
    if table.id in requests.columns:
        df = flag_matches(
            df, table.id, requests.select(table.id).distinct(), "requested"
        )
    else:
        df = df.withColumn("requested", lit(False))
    flag_columns = ["requested"]
    for key in table.foreign_keys:
        if key.parent != table.name:
            flag_columns.append(f"lost_{key.name}")
            df = flag_matches(
                df, key.name, removed[key.parent].drop("requested"), flag_columns[-1]
            )
    return pin(df.filter(" OR ".join(flag_columns)).select(table.id, "requested"))

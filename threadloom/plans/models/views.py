"""Register the five models as SQL temp views whose names are stable across builds.

The views are session-scoped, so they need no metastore. A build points them at its results, and
any later session can register them from the warehouse with `register_models`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from threadloom.plans.models import descriptions
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.descriptions import (
    COMMENTS_VIEW,
    POSTS_VIEW,
    SCORES,
    TFIDF,
    VOCABULARY,
)
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.tables import with_descriptions
from threadloom.storage.warehouse import Warehouse

BASE_MODELS = {
    POSTS_VIEW: (SUBMISSIONS, base_posts),
    COMMENTS_VIEW: (COMMENTS, base_comments),
}

# Warehouse layers that the base views can read from.
STORES, PUBLISHED = "stores", "published"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temp view `name` in its session and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_base_view(
    name: str, raw_df: DataFrame, column_descriptions: dict[str, str] | None = None
) -> DataFrame:
    """Register the named base model over `raw_df`, using the given `column_descriptions` or the defaults."""
    return register_view(
        with_descriptions(
            BASE_MODELS[name][1](raw_df),
            column_descriptions or descriptions.get_column_descriptions(name),
        ),
        name,
    )


def read_raw_tables(warehouse: Warehouse, layer: str) -> list[DataFrame]:
    """Read the current posts and comments from the stores or the published layer."""
    get_table = {STORES: warehouse.store, PUBLISHED: warehouse.published}[layer]
    return [get_table(record_type).read() for record_type, _ in BASE_MODELS.values()]


def save_base_views(warehouse: Warehouse, layer: str) -> None:
    """Persist the source layer and descriptions of the base views."""
    warehouse.note("base_views").save(
        {
            name: {
                "layer": layer,
                "description": descriptions.TABLE_DESCRIPTIONS[name],
                "columns": descriptions.get_column_descriptions(name),
            }
            for name in BASE_MODELS
        }
    )


def register_model_tables(warehouse: Warehouse) -> dict[str, str]:
    """Register the latest version of each existing model table as a view, and return their stored descriptions."""
    tables = {
        name: warehouse.model(name)
        for name in (SCORES, TFIDF, VOCABULARY)
        if warehouse.model(name).exists()
    }
    for name, table in tables.items():
        register_view(table.read(), name)
    return {name: table.description() for name, table in tables.items()}


def register_models(warehouse: Warehouse) -> dict[str, str]:
    """Register all models as views in the warehouse's session, without building anything.

    Returns their stored descriptions by name, which are also listed in the `model_descriptions` view.
    Column descriptions are attached as column comments and shown by DESCRIBE.
    """
    model_descriptions = {}
    for name, metadata in (warehouse.note("base_views").load() or {}).items():
        register_base_view(
            name,
            dict(zip(BASE_MODELS, read_raw_tables(warehouse, metadata["layer"])))[name],
            metadata["columns"],
        )
        model_descriptions[name] = metadata["description"]
    model_descriptions |= register_model_tables(warehouse)
    columns = [
        pa.array(values, pa.string())
        for values in (model_descriptions.keys(), model_descriptions.values())
    ]
    register_view(
        warehouse.spark.createDataFrame(
            pa.table(columns, ["model_name", "description"])
        ),
        "model_descriptions",
    )
    return model_descriptions

"""Data dictionary and summaries of the models exposed to SQL: descriptions, row counts and control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, struct

from threadloom.plans.models.build import MEASURE_COLUMNS


def build_data_dictionary(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model column, with its stored description. Each model is scanned once."""
    return reduce(
        DataFrame.union, (_profile_columns(name, df) for name, df in models.items())
    )


def summarize_models(
    spark: SparkSession, model_descriptions: dict[str, str]
) -> DataFrame:
    """Query each view from `register_models` by name and return its row count, control total and descriptions."""

    def summarize_model(name: str) -> DataFrame:
        df = spark.table(name)
        described_columns = sorted(
            field.name for field in df.schema if field.metadata.get("comment")
        )
        return df.select(
            lit(name).alias("model_name"),
            expr("count(*) AS n_rows"),
            expr(
                f"double(coalesce(sum({MEASURE_COLUMNS.get(name, 'upvotes')}), 0)) AS total"
            ),
            lit(model_descriptions[name]).alias("description"),
            lit(described_columns).alias("described_columns"),
        )

    return reduce(DataFrame.union, map(summarize_model, model_descriptions))


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    column_profiles = [
        struct(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("comment")).cast("string").alias("description"),
            expr("count(*) AS n_rows"),
            expr(f"count(*) - count(`{field.name}`) AS n_nulls"),
        )
        for field in df.schema
    ]
    return df.agg(array(*column_profiles).alias("entries")).selectExpr(
        "inline(entries)"
    )

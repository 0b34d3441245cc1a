"""Flair and hotness models that are trained on earlier posts, saved, and applied to later ones."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
)

from threadloom.functions.dates import SECONDS_PER_HOUR
from threadloom.functions.text import tokens
from threadloom.operators.joins import lookup_join, salted_join
from threadloom.operators.sizes import materialize_unless_small, repartition_small_input
from threadloom.storage.scratch import materialize, materialize_with_totals
from threadloom.storage.tables import Table
from threadloom.storage.versions import SavedModel

# The models are trained on posts created before this UTC date.
TRAINING_CUTOFF = date(2023, 10, 1)

# Constant feature added to every post.
BIAS_TOKEN = "#post"

# Number of hash buckets for the hotness model's features.
HOTNESS_FEATURES = 2**18

# L2 penalty, divided by the number of training posts: a feature must occur in dozens of posts to have much effect.
RIDGE_STRENGTH = 30


def is_before(cutoff: date) -> Column:
    """Return whether the post was created before the cutoff; false if its creation date is null."""
    return (col("creation_date") < cutoff).eqNullSafe(True)


def is_flair_training_post(cutoff: date = TRAINING_CUTOFF) -> Column:
    """Return whether the post is in the flair training set: created before the cutoff, with a non-empty flair."""
    return is_before(cutoff) & (length("link_flair_text") > 0).eqNullSafe(True)


def train_flair_model(posts: DataFrame, model_table: Table) -> bool:
    """Train and save a model that predicts `link_flair_text` from title and text. Return False if there are no posts.

    Complement naive Bayes trains in one pass and handles class imbalance. The model is a table with
    one row per co-occurring category and feature (`clue`), so it scales to any number of either.
    A post's score for a category is the sum of its features' `evidence`, plus the category's
    `per_clue` times the post's feature count.
    """
    features = repartition_small_input(posts, "id").select(
        F.expr("link_flair_text AS category"),
        explode(_build_text_features()).alias("clue"),
    )
    counts = materialize(
        features.groupBy("category", "clue").agg(F.expr("count(*) AS n"))
    )
    feature_counts, totals = materialize_with_totals(
        counts.groupBy("clue").agg(F.expr("sum(n) AS of_clue")),
        distinct=count("*"),
        all=F.sum("of_clue"),
    )
    if not totals["distinct"]:
        return False
    category_weights = counts.groupBy("category").agg(
        F.expr(f"ln({totals['all'] + totals['distinct']} - sum(n)) per_clue")
    )
    model = lookup_join(
        lookup_join(counts, feature_counts, "clue", reused=True),
        materialize_unless_small(category_weights),
        "category",
    )
    model_table.replace(
        model.selectExpr(
            "clue",
            "category",
            "per_clue",
            "ln((of_clue + 1) / (of_clue - n + 1)) AS evidence",
        )
    )
    return True


def suggest_flair(posts: DataFrame, model_table: Table) -> DataFrame:
    """Return each post's actual flair, the flair predicted by the saved model, and the model's confidence."""
    features = repartition_small_input(posts, "id").select(
        "id", "link_flair_text", _build_text_features().alias("clues")
    )
    features = materialize(
        features.selectExpr(
            "id", "link_flair_text", "size(clues) AS n_clues", "explode(clues) AS clue"
        )
    )
    scores = (
        salted_join(features, model_table.read(), "clue")
        .groupBy("id", "link_flair_text", "category")
        .agg(F.expr("round(sum(evidence) + max(n_clues * per_clue), 9) AS score"))
    )
    return (
        scores.selectExpr("*", "score - max(score) OVER (PARTITION BY id) AS lead")
        .groupBy(
            col("id").alias("submission_id"),
            col("link_flair_text").alias("actual_flair"),
        )
        .agg(
            F.expr("min(IF(lead = 0, category, NULL)) AS predicted_flair"),
            F.expr("1 / sum(exp(lead)) AS confidence"),
        )
    )


def train_hotness_model(scores: DataFrame, saved_model: SavedModel) -> bool:
    """Train and save a `score_adjusted` model on features known at posting time. Return False if no post has a score."""
    scored_posts = scores.filter("score_adjusted IS NOT NULL")
    labelled_posts = scored_posts.select(
        col("score_adjusted").alias("label"), _build_posting_features().alias("clues")
    )
    training_df, totals = materialize_with_totals(labelled_posts, n=count("*"))
    if not totals["n"]:
        return False
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=HOTNESS_FEATURES,
            binary=True,
        ),
        LinearRegression(
            solver="l-bfgs",
            standardization=False,
            regParam=RIDGE_STRENGTH / totals["n"],
        ),
    ]
    saved_model.save(Pipeline(stages=stages).fit(training_df))
    return True


def predict_hotness(
    posts: DataFrame, saved_model: SavedModel, *extra_columns: str
) -> DataFrame:
    """Return each post's id, any `extra_columns`, and the saved model's predicted score, clamped to [0, 1]."""
    predictions = saved_model.load().transform(
        posts.select("id", *extra_columns, _build_posting_features().alias("clues"))
    )
    return predictions.selectExpr(
        "id AS submission_id",
        *extra_columns,
        "greatest(0D, least(1D, prediction)) AS predicted_score",
    )


def _build_text_features() -> Column:
    """Return the distinct tokens of the title and text, plus the bias token so that the array is never empty."""
    token_arrays = [
        coalesce(tokens(column), array()) for column in ("title", "selftext")
    ]
    return array_distinct(concat(*token_arrays, array(lit(BIAS_TOKEN))))


def _build_posting_features() -> Column:
    """Return the distinct text features plus metadata features such as `hour=17`. Null is its own category."""
    metadata_exprs = {
        "flair": "link_flair_text",
        "domain": "lower(domain)",
        "self": "is_self",
        "community": "community",
        "hour": f"pmod(unix_seconds(created_at_utc) DIV {SECONDS_PER_HOUR}, 24)",
        "weekday": "weekday(creation_date)",
    }
    features_sql = ", ".join(
        f"concat_ws('=', '{name}', cast({expr} AS string))"
        for name, expr in metadata_exprs.items()
    )
    return concat(_build_text_features(), F.expr(f"array({features_sql})"))

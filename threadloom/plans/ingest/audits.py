"""Ingestion audits covering pending changes, validation failures and missing data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from threadloom.functions.json_values import is_blank, json_type, with_json_fields
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_latest_per_key
from threadloom.operators.sizes import materialize_unless_small, repartition_small_input
from threadloom.sources.archive import parse_and_validate_lines
from threadloom.sources.fetches import (
    get_accepted_fetches,
    is_valid_fetch,
    build_validation_rules,
)
from threadloom.sources.id_list import build_post_name
from threadloom.sources.records import POST_PREFIX, RECORD_TYPES, RecordType
from threadloom.storage.scratch import materialize


def audit_id_list_coverage(
    id_list: DataFrame,
    post_fetches: DataFrame,
    comment_fetches: DataFrame,
    stored_posts: DataFrame,
) -> DataFrame:
    """For each listed id, count its list entries, fetches and fetched comments, and flag whether it is stored."""
    listed_counts = (
        id_list.groupBy("post_id")
        .agg(count("*").alias("times_listed"))
        .withColumn("name", build_post_name())
    )
    fetch_counts = post_fetches.groupBy("name").agg(
        count_distinct("fetch_id").alias("n_fetches")
    )
    comment_counts = comment_fetches.groupBy(col("link_id").alias("name")).agg(
        count_distinct("id").alias("n_comments")
    )
    return (
        listed_counts.join(fetch_counts, "name", "left")
        .join(stored_posts.selectExpr("name", "true AS is_stored"), "name", "left")
        .join(comment_counts, "name", "left")
        .selectExpr(
            "post_id",
            "name",
            "times_listed",
            "coalesce(n_fetches, 0) AS n_fetches",
            "is_stored IS NOT NULL AS is_stored",
            "coalesce(n_comments, 0) AS n_fetched_comments",
        )
    )


def preview_upsert(
    fetches: DataFrame, stored: DataFrame, record: RecordType
) -> DataFrame:
    """Dry-run an upsert, reporting each id's change type (insert, replace or unchanged) and changed columns."""
    column_diffs_sql = ", ".join(
        f"IF(new.{name} <=> old.{name}, NULL, '{name}')"
        for name in sorted(record.columns)
    )
    diffs = _join_latest_with_stored(
        get_accepted_fetches(fetches, record), stored
    ).selectExpr(
        "new.id",
        "new.fetch_id",
        "old.id IS NULL AS is_new",
        f"IF(old.id IS NULL, array(), array_compact(array({column_diffs_sql}))) AS changed_columns",
        "cast(new.ups AS bigint) - old.ups AS ups_change",
    )
    change_type = "CASE WHEN is_new THEN 'insert' WHEN size(changed_columns) > 0 THEN 'replace' ELSE 'unchanged' END"
    return diffs.selectExpr(
        "id",
        "fetch_id",
        f"{change_type} AS change_type",
        "changed_columns",
        "ups_change",
    )


def find_rule_violations(fetches: DataFrame, record: RecordType) -> DataFrame:
    """Return one row per fetch and column that fails validation. Valid fetches are filtered out at the scan."""
    rules = build_validation_rules(record)
    rule_checks_sql = ", ".join(
        f"'{rule.column}', '{rule.kind}', {rule.is_broken}" for rule in rules
    )
    return (
        fetches.filter(~is_valid_fetch(record))
        .selectExpr(
            "fetch_id",
            "id",
            f"stack({len(rules)}, {rule_checks_sql}) AS (column_name, broken_rule, is_broken)",
        )
        .filter("is_broken")
        .selectExpr(
            f"'{record.name}' AS table_name",
            "fetch_id",
            "column_name",
            "broken_rule",
            "id AS record_id",
        )
        .distinct()
    )


def audit_dump_lines(lines: DataFrame) -> DataFrame:
    """Return each dump line's validation result, including any rejection reason and invalid fields."""
    unknown_type_results = lines.filter(
        ~col("record_type").isin([record.dump_name for record in RECORD_TYPES])
    ).selectExpr(
        "line_id",
        "'unknown_type' AS verdict",
        "cast(array() AS array<string>) AS bad_fields",
    )
    known_type_results = [
        parse_and_validate_lines(
            repartition_small_input(lines, "line_id"), record
        ).select(unknown_type_results.columns)
        for record in RECORD_TYPES
    ]
    return reduce(DataFrame.unionByName, known_type_results, unknown_type_results)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Per record type, count the lines where each top-level key, declared or not, is present, empty or absent."""
    known_type_lines = lines.filter(
        col("record_type").isin([record.dump_name for record in RECORD_TYPES])
    )
    exploded_fields = (
        with_json_fields(
            repartition_small_input(known_type_lines, "line_id").select(
                "record_type", "payload"
            ),
            "payload",
        )
        .selectExpr("record_type", "fields IS NOT NULL AS is_object", "fields")
        .selectExpr(
            "record_type",
            "is_object",
            "posexplode_outer(fields) AS (place, field_name, value)",
        )
    )
    observed_fields = materialize(
        exploded_fields.groupBy("record_type", "field_name").agg(
            expr("count(*) AS n_present"),
            expr(f"count_if({is_blank('value', json_type('value'))}) AS n_empty"),
            # Count each object once, using its first key's row, or its single null row if it has no keys.
            expr("count_if(is_object AND coalesce(place, 0) = 0) AS n_lines"),
        )
    )
    values_sql = ", ".join(
        f"('{record.dump_name}', '{name}')"
        for record in RECORD_TYPES
        for name in record.field_names
    )
    declared_fields = lines.sparkSession.sql(
        f"SELECT *, true AS is_declared FROM VALUES {values_sql} AS (record_type, field_name)"
    )
    line_counts = observed_fields.groupBy("record_type").agg(
        F.sum("n_lines").alias("n_lines")
    )
    field_stats = (
        observed_fields.filter("field_name IS NOT NULL")
        .unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("record_type", "field_name")
        .agg(
            expr("count(is_declared) > 0 AS is_declared"),
            expr("coalesce(sum(n_present), 0) AS n_present"),
            expr("coalesce(sum(n_empty), 0) AS n_empty"),
        )
    )
    # Safe to broadcast: `line_counts` has one row per declared record type.
    with_line_counts = field_stats.join(broadcast(line_counts), "record_type", "left")
    return with_line_counts.selectExpr(
        *field_stats.columns, "coalesce(n_lines, 0) - n_present AS n_absent"
    )


def find_orphan_comments(post_names: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comments (name, link_id, parent_id) whose post or parent comment is missing and needs fetching.

    Each distinct foreign key is checked once, and only the few missing keys are joined back. This
    avoids skewing a single task when one thread or parent has a large share of all comments.
    """
    comment_refs = comments.select("name", "link_id", "parent_id").dropna()

    def find_missing_keys(
        children: DataFrame, foreign_key: str, parents: DataFrame, flag_col: str
    ) -> DataFrame:
        parent_keys = parents.select(col("name").alias(foreign_key)).distinct()
        missing_keys = (
            children.select(foreign_key)
            .distinct()
            .join(parent_keys, foreign_key, "left_anti")
        )
        return materialize_unless_small(missing_keys.withColumn(flag_col, lit(True)))

    missing_posts = find_missing_keys(comment_refs, "link_id", post_names, "post_lost")
    missing_parents = find_missing_keys(
        comment_refs.filter("parent_id != link_id"),
        "parent_id",
        comments,
        "parent_lost",
    )
    with_post_flag = lookup_join(
        comment_refs, missing_posts, "link_id", "left", reused=True
    )
    return (
        lookup_join(with_post_flag, missing_parents, "parent_id", "left")
        .selectExpr(
            *comment_refs.columns,
            "post_lost IS NOT NULL AS missing_post",
            "parent_lost IS NOT NULL AND parent_id != link_id AS missing_parent",
        )
        .filter("missing_post OR missing_parent")
        .distinct()
    )


def find_posts_to_refetch(
    id_list: DataFrame, stored_posts: DataFrame, stored_comments: DataFrame
) -> DataFrame:
    """Return the `post_id` of each thread that is incomplete in the stores, with the `reasons`.

    comments_missing       the post's `num_comments` exceeds the number of stored comments
    comments_without_post  comments are stored, but their post isn't
    listed_not_stored      the post is on the id list, but isn't stored
    parent_missing         a stored comment replies to one that isn't stored
    """
    post_refs = [
        id_list.select(build_post_name(), lit(1).alias("listed")),
        stored_posts.selectExpr("name", "1 AS stored", "num_comments AS claimed"),
        stored_comments.selectExpr("link_id AS name", "1 AS comment"),
        find_orphan_comments(stored_posts, stored_comments)
        .filter("missing_parent")
        .selectExpr("link_id AS name", "1 AS orphan"),
    ]
    reasons_expr = """array_compact(array(
        IF(max(claimed) > count(comment), 'comments_missing', NULL),
        IF(count(stored) = 0 AND count(comment) > 0, 'comments_without_post', NULL),
        IF(count(stored) = 0 AND count(listed) > 0, 'listed_not_stored', NULL),
        IF(count(orphan) > 0, 'parent_missing', NULL)
    )) AS reasons"""
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), post_refs)
        .filter(col("name").startswith(POST_PREFIX))
        .groupBy("name")
        .agg(expr(reasons_expr))
        .filter("size(reasons) > 0")
        .selectExpr(f"substring(name, {len(POST_PREFIX) + 1}) AS post_id", "reasons")
    )


def audit_freshness(
    stored: DataFrame, fetches: DataFrame, record: RecordType
) -> DataFrame:
    """Report the pending record count and ingestion lag for each fetched community.

    A record is pending if its latest valid fetch is not stored or differs from the stored row;
    rejected fetches are never pending. `seconds_behind` is the time from the oldest pending fetch
    to the community's latest fetch, or 0 if nothing is pending.
    """
    is_unchanged = " AND ".join(f"new.{name} <=> old.{name}" for name in record.columns)
    pending = _join_latest_with_stored(
        get_accepted_fetches(fetches, record, "fetched_at"), stored
    ).filter(f"NOT ({is_unchanged})")
    events = fetches.select("community", "fetched_at").unionByName(
        pending.selectExpr("new.community", "fetched_at AS pending_at"),
        allowMissingColumns=True,
    )
    return events.groupBy(lit(record.name).alias("table_name"), "community").agg(
        expr("max(fetched_at) AS last_fetched_at"),
        expr("count(pending_at) AS n_pending"),
        expr("min(pending_at) AS oldest_pending_at"),
        expr(
            "coalesce(unix_seconds(max(fetched_at)) - unix_seconds(min(pending_at)), 0) AS seconds_behind"
        ),
    )


def _join_latest_with_stored(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join each id's latest fetch (aliased `new`) to its stored row (aliased `old`)."""
    latest_fetches = get_latest_per_key(accepted, ["id"], "fetch_id").alias("new")
    return latest_fetches.join(stored.alias("old"), expr("new.id = old.id"), "left")

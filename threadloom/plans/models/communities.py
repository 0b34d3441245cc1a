"""The three model tables, computed independently for each community.

    communities/v000001-all/thread_tfidf    every community, built in one job
    communities/v000002-one/thread_tfidf    one community, rebuilt later; supersedes its rows in earlier versions

A build's tables are committed atomically, and a build never modifies another build's output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadloom.functions.text import DEFAULT_STOP_WORDS, StopWords
from threadloom.operators.joins import lookup_join
from threadloom.operators.sizes import materialize_narrow, materialize_unless_small
from threadloom.operators.tfidf import compute_tfidf
from threadloom.plans.models.descriptions import (
    COLUMN_DESCRIPTIONS,
    SCORES,
    TFIDF,
    VOCABULARY,
)
from threadloom.plans.models.hotness import score_posts
from threadloom.plans.models.threads import THREAD_KEY, count_thread_words
from threadloom.plans.models.vocabulary import build_vocabulary_from_models
from threadloom.session import run_concurrently
from threadloom.storage.files import Folder
from threadloom.storage.scratch import scratch_scope
from threadloom.storage.tables import with_descriptions
from threadloom.storage.versions import VersionedFolder
from threadloom.storage.warehouse import Warehouse

ALL, ONE = "all", "one"
NAME_FILE = "_COMMUNITY"
GROUP_COLUMNS = ["community"]


class CommunityModels(VersionedFolder):
    """Scores, TF-IDF and vocabulary with a `community` column. A comment belongs to the community of its post."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.path("communities"))

    def build(
        self,
        posts: DataFrame,
        comments: DataFrame,
        stop_words: StopWords = DEFAULT_STOP_WORDS,
        community: str | None = None,
    ) -> None:
        """Build the tables for one `community`, or for all, from the base models. `posts` must have a `community` column."""
        _, folder = self._begin(ALL if community is None else ONE)

        def write_table(name: str, df: DataFrame, lookup_key: str) -> DataFrame:
            annotated_df = with_descriptions(df, COLUMN_DESCRIPTIONS)
            annotated_df.sortWithinPartitions(*GROUP_COLUMNS, lookup_key).write.parquet(
                f"{folder.path}/{name}"
            )
            return self.spark.read.schema(annotated_df.schema).parquet(
                f"{folder.path}/{name}"
            )

        def write_tfidf() -> DataFrame:
            word_counts = materialize_narrow(
                count_thread_words(posts, comments, stop_words, *GROUP_COLUMNS)
            )
            return write_table(
                TFIDF, compute_tfidf(word_counts, THREAD_KEY, by=GROUP_COLUMNS), "word"
            )

        with scratch_scope():
            if community is not None:
                posts = posts.filter(col("community") == community)
                thread_ids = materialize_unless_small(
                    posts.selectExpr(f"id AS {THREAD_KEY}")
                )
                comments = lookup_join(
                    comments.select(THREAD_KEY, "body"),
                    thread_ids,
                    THREAD_KEY,
                    "left_semi",
                    reused=True,
                )
                folder.write_text(NAME_FILE, community)
            jobs = write_tfidf, lambda: write_table(
                SCORES, score_posts(posts, GROUP_COLUMNS), "id"
            )
            write_table(
                VOCABULARY,
                build_vocabulary_from_models(
                    *run_concurrently(self.spark, *jobs), GROUP_COLUMNS
                ),
                "word",
            )
        self._commit(folder)

    def read(self, name: str, community: str | None = None) -> DataFrame:
        """Read the latest build of the named table, for one `community` or for all."""
        dfs, rebuilt_communities = [], []
        for version in reversed(self.versions()):
            if version.kind == ALL:
                dfs.append(
                    self.spark.read.parquet(f"{version.path}/{name}").filter(
                        ~col("community").isin(rebuilt_communities)
                    )
                )
                break
            if (
                version_community := Folder(self.spark, version.path).read_text(
                    NAME_FILE
                )
            ) not in rebuilt_communities:
                rebuilt_communities.append(version_community)
                if community in (None, version_community):
                    dfs.append(self.spark.read.parquet(f"{version.path}/{name}"))
        if not dfs:
            raise FileNotFoundError(
                f"no such models have been built in {self.folder.path}"
            )
        return (
            reduce(DataFrame.union, dfs)
            if community is None
            else dfs[0].filter(col("community") == community)
        )

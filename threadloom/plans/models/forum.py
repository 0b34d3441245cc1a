"""Models computed on demand from a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from threadloom.operators.sizes import materialize_narrow
from threadloom.operators.tfidf import compute_tfidf
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.hotness import fit_post_bounds, with_score
from threadloom.plans.models.threads import THREAD_KEY, count_thread_words
from threadloom.plans.models.vocabulary import build_vocabulary_from_counts
from threadloom.sources.folder import DataFolder
from threadloom.sources.records import COMMENTS, SUBMISSIONS


class Forum(DataFolder):
    """Models for ad hoc analysis. A deployment builds the model tables once and passes them to the same jobs."""

    @cached_property
    def posts(self) -> DataFrame:
        """The base posts model, including the `community` column."""
        return base_posts(self.raw(SUBMISSIONS), "community")

    @cached_property
    def comments(self) -> DataFrame:
        """The base comments model, including the `community` column."""
        return base_comments(self.raw(COMMENTS), "community")

    @cached_property
    def scores(self) -> DataFrame:
        """The posts with `score_adjusted`."""
        return with_score(self.posts, fit_post_bounds(self.posts)).selectExpr(
            *self.posts.columns, "score_adjusted"
        )

    def word_counts(
        self, *post_columns: str, words: DataFrame | None = None
    ) -> DataFrame:
        """Count words per thread, optionally limited to `words`. `post_columns` may include `score_adjusted`."""
        posts = self.scores if "score_adjusted" in post_columns else self.posts
        return count_thread_words(
            posts, self.comments, self.stop_words, *post_columns, only=words
        )

    def tfidf(
        self, *post_columns: str, words: DataFrame | None = None, reused: bool = False
    ) -> DataFrame:
        """Compute TF-IDF per thread with the given `post_columns`, optionally limited to `words`."""
        counts = materialize_narrow(self.word_counts(*post_columns, words=words))
        return compute_tfidf(counts, THREAD_KEY, *post_columns, reused=reused)

    def vocabulary(self) -> DataFrame:
        """Build the vocabulary, scoring each word by its hotness-weighted TF-IDF."""
        return build_vocabulary_from_counts(self.word_counts("score_adjusted"))

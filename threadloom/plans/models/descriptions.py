"""Model names and their table and column descriptions. The descriptions are stored with the data."""

POSTS_VIEW = "base_submissions"
COMMENTS_VIEW = "base_comments"
SCORES = "submissions_score_adjusted"
TFIDF = "thread_tfidf"
VOCABULARY = "dim_words"

TABLE_DESCRIPTIONS = {
    POSTS_VIEW: "Every stored post under clear column names, with its prefixed id, UTC times and full link.",
    COMMENTS_VIEW: "Every stored comment under clear column names, with its prefixed id, UTC times and full link.",
    SCORES: "Every post with its hotness from 0 to 1, and the steps toward that score.",
    TFIDF: "The weight of every word in every thread: a text post's title, text and readable comments.",
    VOCABULARY: "The vocabulary: every word of the threads, scored by how strongly it occurs in hot ones.",
    "community_vocabulary": "The vocabulary of each community, computed as if it were the only one.",
}

COLUMN_DESCRIPTIONS = {
    "id": "The post's id with its kind prefix; unique and never null.",
    "submission_id": "The prefixed id of the post that opens the thread.",
    "community": "The community that the post was made in.",
    "archived": "Whether the post is closed to new votes.",
    "author_id": "The author's account id; null once the account is deleted.",
    "author_name": "The author's user name; null once the account is deleted.",
    "author_flair_text": "The badge shown beside the author's name.",
    "created_at_utc": "When the post was made.",
    "creation_date": "The UTC date on which the post was made.",
    "domain": "The host that a link post points to, or self.<community> for a text post.",
    "is_self": "True for a text post, false for a link.",
    "link_flair_text": "The category that the post is filed under.",
    "link_flair_type": "The format of the category label.",
    "num_comments": "The number of comments as the forum reports it, which may differ from those stored.",
    "num_crossposts": "How often the post was shared to other communities.",
    "submission_url": "The full address of the post on the forum.",
    "upvotes": "The votes that the post had when it was last fetched.",
    "upvote_ratio": "The share of upvotes among all votes.",
    "selftext": "The post's text; empty for links and title-only posts.",
    "subreddit_subscribers": "The size of the community when the post was fetched.",
    "title": "The post's title.",
    "url": "Where a link post leads; a text post leads to itself.",
    "upvotes_capped": "upvotes, at most the median of their distinct values.",
    "n_comments_capped": "num_comments, at most the median of its distinct values.",
    "upvotes_rescaled": "upvotes_capped minus its median, in interquartile ranges.",
    "n_comments_rescaled": "n_comments_capped minus its median, in interquartile ranges.",
    "upvotes_minmax": "upvotes_rescaled mapped onto 0 to 1.",
    "n_comments_minmax": "n_comments_rescaled mapped onto 0 to 1.",
    "score_adjusted": "Hotness: the mean of the two minmax columns; null if either is null.",
    "word": "A run of two or more letters a-z in lower-cased text; never a stop word.",
    "tf": "The word's share of the thread's tokens, stop words included.",
    "docs_with_word": "The number of threads of over 30 tokens that contain the word.",
    "idf": "The natural logarithm of all threads, however short, divided by docs_with_word.",
    "tfidf": "tf times idf.",
    "word_score": "tfidf times hotness, summed over the word's threads; unscored threads count as average ones.",
}

# Columns that exist only on comments, or whose meaning differs for comments.
COMMENT_COLUMN_DESCRIPTIONS = {
    "id": "The comment's id with its kind prefix; unique and never null.",
    "archived": "Whether the comment is closed to new votes.",
    "body": "The comment's text; a marker such as [deleted] once it is gone.",
    "created_at_utc": "When the comment was written.",
    "creation_date": "The UTC date on which the comment was written.",
    "distinguished": "moderator or admin if the author spoke in that role; otherwise null.",
    "is_submitter": "Whether the comment is by the author of the post.",
    "parent_id": "The prefixed id of the comment replied to, or that of the post for a top-level comment.",
    "url": "The full address of the comment on the forum.",
    "upvotes": "The votes that the comment had when it was last fetched; may be negative.",
}


def get_column_descriptions(model: str) -> dict[str, str]:
    """Return the column descriptions for the given model."""
    return (
        {**COLUMN_DESCRIPTIONS, **COMMENT_COLUMN_DESCRIPTIONS}
        if model == COMMENTS_VIEW
        else COLUMN_DESCRIPTIONS
    )

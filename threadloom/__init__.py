"""Forum analytics on Spark: load posts and comments, model them, and report on them."""

__version__ = "0.1.0"

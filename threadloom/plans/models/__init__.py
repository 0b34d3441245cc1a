"""Data models: base views, data tests, hotness, thread TF-IDF and the vocabulary."""

"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator states otherwise, null text is treated
as empty, other columns are ignored, and empty input produces empty output. Nothing else in the library
depends on this package.
"""

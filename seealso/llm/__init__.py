"""Operators that turn raw pages, documents and chats into training data for language models.

Each module implements one DataFrame-to-DataFrame operator. ``queries`` applies them to the
tables in an input directory. The rest of ``seealso`` does not depend on this package.
"""

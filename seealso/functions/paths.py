"""Conversions between article titles and the paths in the hit log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seealso.settings import PATH_PREFIX


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the text, or return null if it does not start with that prefix."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1)))


def path_to_title(path: Column) -> Column:
    """Extract the article title from a path, without case folding, trimming or URL decoding."""
    return strip_prefix(path, PATH_PREFIX)


def title_to_path(title: Column | str) -> Column:
    """Build an article's path from its title, without escaping."""
    return F.concat(F.lit(PATH_PREFIX), title)

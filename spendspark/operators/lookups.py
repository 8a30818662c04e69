"""Joins of a large table with what a feed of posts names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def rows_named_by(table: DataFrame, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose ``keys`` occur in ``requests``.

    An inner join with the distinct request keys, so that either side can be
    broadcast: adaptive execution measures the keys at run time and streams the
    table past them where they are small, at any number of rows.
    """
    return table.join(requests.select(*keys).distinct(), list(keys))

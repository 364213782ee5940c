"""Text helpers: ids, dates and lake paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lake data path: <zone>/<feed>/<feed>_date=YYYY-MM-DD/<name>, nothing nested below.
LAKE_PATH_PATTERN = r"^(raw|landing)/([^/]+)/([^/]+)_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"
# The data file suffix of each expected feed.
FEED_SUFFIX = {"orders": ".jsonl", "stock": ".csv"}


def store_of_order(order_id: Column) -> Column:
    """The store part of ``ORD_<date>_<store>_<order>``: the third underscore-separated part, as text."""
    return F.split_part(order_id, F.lit("_"), F.lit(3))


def date_text(d: Column) -> Column:
    """A date written as ``YYYY-MM-DD``."""
    return F.date_format(d, "yyyy-MM-dd")


def lake_path_parts(path: Column) -> dict[str, Column]:
    """Zone, feed, partition date and file name of a lake path; NULLs when it has another shape.

    The feed named in the directory must match the ``<feed>_date`` prefix.
    """
    zone = F.regexp_extract(path, LAKE_PATH_PATTERN, 1)
    feed = F.regexp_extract(path, LAKE_PATH_PATTERN, 2)
    prefix = F.regexp_extract(path, LAKE_PATH_PATTERN, 3)
    day = F.regexp_extract(path, LAKE_PATH_PATTERN, 4)
    name = F.regexp_extract(path, LAKE_PATH_PATTERN, 5)
    ok = path.rlike(LAKE_PATH_PATTERN) & (feed == prefix)
    return {
        "zone": F.when(ok, zone),
        "feed": F.when(ok, feed),
        "partition_date": F.when(ok, F.try_to_date(day, "yyyy-MM-dd")),
        "name": F.when(ok, name),
    }


def is_data_file(feed: Column, name: Column) -> Column:
    """True when the file name carries the data suffix of its feed (only orders and stock have one)."""
    cond = F.lit(False)
    for f, suffix in FEED_SUFFIX.items():
        cond = cond | ((feed == f) & name.endswith(suffix))
    return F.coalesce(cond, F.lit(False))

"""Listing feeds with different columns, brought to one layout before they are served."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.functions import AS_OF, finite_number
from propwise.operators.cleaning import REQUIRED_COLUMNS, MissingColumnsError

FEED_COLUMNS = {"listing_id": "long", "city": "string", "neighborhood": "string", "type": "string", "beds": "double",
                "baths": "double", "size": "string", "price": "double", "date": "string"}


def _names(feed: DataFrame) -> dict[str, str]:
    """The feed's own column names by their plain form: stripped and lower-cased."""
    return {c.strip().lower(): c for c in feed.columns}


def check_feeds(feeds: Mapping[object, DataFrame]) -> None:
    """Fail, naming each feed and its columns, where a feed lacks a required column or has one twice."""
    faults = []
    for name, feed in feeds.items():
        found = Counter(c.strip().lower() for c in feed.columns)
        missing = [c for c in ("listing_id", *REQUIRED_COLUMNS) if c not in found]
        twice = [c for c in FEED_COLUMNS if found[c] > 1]
        faults += [f"feed {name} lacks {', '.join(missing)}"] * bool(missing) + [f"feed {name} has {', '.join(twice)} more than once"] * bool(twice)
    if faults:
        raise MissingColumnsError("; ".join(faults))


def merge_feeds(feeds: Mapping[object, DataFrame], as_of: _dt.date = AS_OF) -> DataFrame:
    """All rows of ``feeds`` as listing records with their ``feed``.

    Columns are matched by each feed's own names, whatever their order, case and
    outer spaces; others are ignored. In a feed without dates every listing has
    the date ``as_of``. Other absent columns, as the type, are null, and so are
    values that aren't of their column's type.
    """
    check_feeds(feeds)

    def conformed(name: object, feed: DataFrame) -> DataFrame:
        own = _names(feed)
        absent = {"date": F.lit(as_of.isoformat())}

        def column(c: str, kind: str) -> Column:
            if c not in own:
                return absent.get(c, F.lit(None)).cast(kind)
            return finite_number(feed[f"`{own[c]}`"]) if kind == "double" else feed[f"`{own[c]}`"].try_cast(kind)
        return feed.select(F.lit(name).alias("feed"), *(column(c, kind).alias(c) for c, kind in FEED_COLUMNS.items()))
    return reduce(DataFrame.unionByName, (conformed(name, feed) for name, feed in feeds.items()))

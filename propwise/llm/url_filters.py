"""Judge captured pages by the URL lists in force when they were fetched.

List entries are dated: a domain is added to a list or removed from it. Between
two events of a domain its state holds, which makes validity intervals. Each
capture meets the intervals of its host and of the domains above it that are
valid at its fetch time. Intervals are cut at months and joined by domain and
month, so a capture never meets the whole history of its domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and the domains above it, down to two labels; a single label stays alone."""
    parts = F.split(name, r"\.")
    last = F.greatest(F.size(parts) - 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def _month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def validity(entries: DataFrame) -> DataFrame:
    """(list, domain, since, until) from events (list, domain, listed, at); ``until`` is null while it lasts.

    Of events at the same time an addition counts last. Events without list, domain or time say nothing.
    """
    events = (entries.filter("list is not null and domain is not null and at is not null")
              .groupBy("list", F.lower("domain").alias("domain"), F.col("at").alias("since")).agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("list", "domain").orderBy("since")
    return events.withColumn("until", F.lead("since").over(following)).filter("listed").select("list", "domain", "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (page_id, url, fetched_at) with ``lists``, the sorted names of lists that held it, and ``blocked``.

    Captures without a host or a time are on no list. Equal captures are
    judged once and all returned.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    last = captures.agg(F.max("fetched_at")).first()[0]
    until = F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    months = F.explode(F.sequence(_month(F.col("since")), _month(until)))
    intervals = validity(entries).filter(F.col("since") <= F.lit(last)).withColumn("month", months)
    keys = captures.select(host(F.col("url")).alias("host"), "fetched_at").filter("host is not null and fetched_at is not null").distinct()
    keys = keys.select("host", "fetched_at", F.explode(domains(F.col("host"))).alias("domain"), _month(F.col("fetched_at")).alias("month"))
    held = (keys.join(intervals, ["domain", "month"]).filter("fetched_at >= since and (until is null or fetched_at < until)")
            .groupBy("host", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (captures.withColumn("host", host(F.col("url"))).join(held, ["host", "fetched_at"], "left")
            .select("page_id", "url", "host", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNotNull().alias("blocked")))

"""Checking page captures against the URL lists of their day.

A list is kept as dated events: an entry is added, removed, perhaps added again. The
events become validity intervals, and each capture is judged by the entries that were
valid when it was fetched, not by today's list. An entry names a domain, which covers
its subdomains, or a domain with the start of a path. Captures therefore look up the
few names that could cover them, an equality join; no capture meets a whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricepanel.llm.tables import packed, saved, small_side


def _plain_host(host: Column) -> Column:
    """A host name in lower case and without ``www.``, unless only a top-level domain would be left."""
    return F.regexp_replace(F.lower(host), r"^www\.(?=[^.]+\.[^.])", "")


def plain_entry(entry: Column) -> Column:
    """A list entry in the form of ``covering_names``: no scheme, port or spare slashes, and a plain host."""
    parts = F.split(F.regexp_replace(entry, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), "/")
    host = _plain_host(F.regexp_replace(parts[0], r":\d*$", ""))
    path = F.filter(F.slice(parts, 2, F.size(parts)), lambda p: p != "")
    return F.array_join(F.concat(F.array(host), path), "/")


def validity_intervals(events: DataFrame) -> DataFrame:
    """``(list, entry, valid_from, valid_to)`` from events ``(list, entry, at, listed)``.

    ``listed`` is true where an entry is added and false where it is removed. Several
    events of one moment count as an addition if any is one. Repeated additions
    continue an interval; ``valid_to`` is excluded, and null while the entry stands.
    Spellings of one entry (``WWW.Site.example/ads/``, ``site.example/ads``) count as
    the same and come out in plain form. Events without a time, entry or ``listed``
    are left out.
    """
    key = ["list", "entry"]
    moments = (events.withColumn("entry", plain_entry(F.col("entry")))
               .where("at is not null and entry <> '' and listed is not null")
               .groupBy(*key, "at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy(*key).orderBy("at")
    changes = moments.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return (changes.withColumn("valid_to", F.lead("at").over(order)).where("listed")
            .select(*key, F.col("at").alias("valid_from"), "valid_to"))


def covering_names(url: Column, path_parts: int | None = None) -> Column:
    """All entries that could cover a URL: its domains, and its host with path starts.

    Path starts have up to ``path_parts`` parts, or as many as the URL has.
    Host names are compared in lower case, without ``www.`` and port. A URL that
    cannot be read has none.
    """
    host = _plain_host(F.try_parse_url(url, F.lit("HOST")))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "/"), lambda p: p != "")
    depth = F.size(path) if path_parts is None else F.least(F.size(path), F.lit(path_parts))
    starts = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(F.coalesce(host, F.lit("")) != "", F.array_distinct(F.concat(domains, starts)))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """``captures`` with ``entries``, the ``list:entry`` names valid at fetch time, and ``blocked``.

    ``captures`` has ``url`` and ``fetched_at`` among its columns. A capture without
    either is covered by nothing. Repeated rows get equal results. Columns named like
    the new ones are replaced.
    """
    intervals = saved(validity_intervals(events), "list-intervals")
    # Path starts longer than the longest entry could not match.
    deepest = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    # Captures of one address and time are judged once, so a flood of them costs one row.
    key = F.xxhash64("url", "fetched_at")
    names = (captures.where("url is not null and fetched_at is not null")
             .select(key.alias("_capture"), "url", "fetched_at").distinct()
             .select("_capture", "fetched_at", F.explode(covering_names(F.col("url"), deepest)).alias("entry")))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = saved(names.join(small_side(intervals), "entry").where(valid).groupBy("_capture")
                 .agg(F.array_sort(F.collect_set(F.concat_ws(":", "list", "entry"))).alias("entries")), "list-hits")
    entries = F.coalesce("entries", F.array().cast("array<string>"))
    return (packed(captures.drop("entries", "blocked"), _capture=key).join(small_side(hits), "_capture", "left")
            .select("row.*", entries.alias("entries"), (F.size(entries) > 0).alias("blocked")))

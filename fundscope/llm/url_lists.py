"""Evaluates captures of web pages against URL lists as they stood when each page was fetched.

List entries are dated: a host is listed from one day on and may be taken off and listed again. The
changes of an entry become validity intervals, and each capture is joined to the interval that holds
its fetch time. An entry covers its host and all hosts below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import unused


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case, without user, port or closing dot; null if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, host, valid_from, valid_to)`` from dated changes (list, host, changed_at, listed).

    An interval runs from a change that lists the host up to the next change of that entry, or
    without end. Of changes at the same time, listing wins. Changes without a host, time or direction
    have no effect.
    """
    known = changes.where("host is not null and changed_at is not null and listed is not null")
    known = known.groupBy("list", F.lower("host").alias("host"), "changed_at").agg(F.max("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("list", "host").orderBy("changed_at"))
    return known.withColumn("valid_to", later).where("listed").select("list", "host", F.col("changed_at").alias("valid_from"), "valid_to")


def lists_at_fetch(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                   column: str = "listed_in") -> DataFrame:
    """``captures`` with the sorted names of the lists that held their host, or a host above it, at
    fetch time (``column`` replaces a column of that name).

    Every row is kept. Captures without a host or fetch time are in no list. Each distinct pair of
    host and fetch time is evaluated once, however many captures share it.
    """
    host, at, found = unused(captures, "host", "at", "found")
    captures = captures.withColumns({host: host_of(url), at: F.col(fetched_at)})
    visits = captures.select(F.col(host).alias("visited"), F.col(at).alias("at")).where("visited is not null and at is not null").distinct()
    labels = F.split("visited", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = visits.withColumn("host", F.explode(above)).join(validity_intervals(changes), "host").where(
        "at >= valid_from and (valid_to is null or at < valid_to)")
    active = active.groupBy("visited", F.col("at").alias("visited_at")).agg(F.array_sort(F.collect_set("list")).alias(found))
    joined = captures.join(active, (F.col(host) == F.col("visited")) & (F.col(at) == F.col("visited_at")), "left")
    return joined.withColumn(column, F.coalesce(found, F.array().cast("array<string>"))).drop(*{host, at, found, "visited", "visited_at"} - {column})

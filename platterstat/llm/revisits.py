"""Full responses for "not modified" records of a web archive.

A crawler that asks for a page it has seen may get status 304, which has headers
but no body. The record is resolved by the latest earlier full response for the
same page: if its validators agree, that body is still current, and its headers
are updated with those of the 304 that may change.

The join runs over rows in order of page and time. Ordered rows are dealt out in
ranges, so a page with any number of captures is spread over many tasks; a task
looks back within its range, and beyond it to one row per earlier range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed

#: Headers that describe one message or connection; a 304 doesn't change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                 "transfer-encoding", "upgrade"]
#: Query parameters that don't choose the content.
TRACKING = r"(utm_[^=&]*|ref|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment,
    tracking parameter or closing slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://(www[.])?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/(index[.]html?)?$", "")
    query = F.array_join(F.sort_array(F.filter(
        F.split(F.regexp_extract(bare, "[?](.*)$", 1), "&"),
        lambda part: (part != "") & ~part.rlike(f"^{TRACKING}(=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def merge_headers(stored: Column, update: Column) -> Column:
    """``stored`` with the headers of ``update`` that may change; names in lower case."""
    changes = F.map_filter(F.coalesce(update, F.create_map().cast("map<string,string>")),
                           lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                        lambda name, _: ~F.map_contains_key(changes, name))
    return F.map_concat(kept, changes)


def _state(asked: Column, found: Column) -> Column:
    """How the validators of a 304 and of the response before it compare."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    same = F.coalesce(tag(asked) == tag(found["headers"]),
                      asked["last-modified"] == found["headers"]["last-modified"])
    return (F.when(found.isNull(), "no earlier response").when(same, "resolved")
            .when(~same, "changed").otherwise("no validator"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per 304 record of ``captures`` (``record_id, url, fetched_at, status,
    headers``, header names in lower case): ``record_id, page, fetched_at, state,
    response_id, headers``.

    ``state`` is ``resolved``, ``changed`` (a validator differs), ``no validator``
    or ``no earlier response``; only resolved rows have merged headers. Entity
    tags decide; dates do where either side has no tag. Captures of the same time
    are ordered by ``record_id``. Rows without a url or time can't be placed and
    have no earlier response. Only full responses (status 200) count.
    """
    usable = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at", "status", "headers",
        usable.alias("usable"))
    placed = checkpointed(rows.where("usable").repartitionByRange("page", "fetched_at", "record_id").withColumn(
        "range", F.spark_partition_id()))
    response = F.when(F.col("status") == 200, F.struct("record_id", "headers"))
    before = (Window.partitionBy("page", "range").orderBy("fetched_at", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    near = placed.withColumn("near", F.last(response, ignorenulls=True).over(before)).where("status = 304")
    lasts = placed.where("status = 200").groupBy("page", "range").agg(
        F.max_by(F.struct("record_id", "headers"), F.struct("fetched_at", "record_id")).alias("last"))
    ranges = placed.select("page", "range").distinct().join(lasts, ["page", "range"], "left")
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = ranges.select("page", "range", F.last("last", ignorenulls=True).over(earlier).alias("far"))
    found = near.join(far, ["page", "range"], "left").withColumn("found", F.coalesce("near", "far"))
    lost = rows.where("NOT usable AND status = 304").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    columns = ["record_id", "page", "fetched_at", "headers", "found"]
    resolved = found.select(columns).unionByName(lost.select(columns)).withColumn(
        "state", _state(F.col("headers"), F.col("found")))
    return resolved.select(
        "record_id", "page", "fetched_at", "state", F.col("found.record_id").alias("response_id"),
        F.when(F.col("state") == "resolved", merge_headers(F.col("found.headers"), F.col("headers"))).alias("headers"))

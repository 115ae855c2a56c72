"""Full responses for web-archive records that only say "not modified".

A crawler stores a page once; later visits that the server answers with status
304 become revisit records without content. Each is joined to the latest
earlier full response of the same canonical address, checked against that
response's validators, and gets its content and the headers that a 304 may
change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import bind

#: The fields that a "not modified" answer brings up to date in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same resource.

    Scheme and host in lower case, no user, default port, fragment or empty
    query, and "/" for an empty path. NULL and texts that are no web address
    stay as they are.
    """
    pattern = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?(?:#.*)?$"
    part = lambda i: F.regexp_extract(F.trim(url), pattern, i)
    scheme, port = F.lower(part(1)), part(3)
    default = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    return F.when(part(2) == "", url).otherwise(
        F.concat(
            scheme, F.lit("://"), F.rtrim(F.lower(part(2)), F.lit(".")), F.when(default, "").otherwise(F.concat(F.lit(":"), port)),
            F.when(part(4) == "", "/").otherwise(part(4)), F.when(part(5) == "", "").otherwise(F.concat(F.lit("?"), part(5))),
        )
    )


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of equal names the last counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    lower = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return bind(lower, lambda es: F.map_from_entries(F.filter(es, lambda e, i: ~F.exists(F.slice(es, i + 2, F.size(es)), lambda later: later["key"] == e["key"]))))


def _agree(mine: Column, stored: Column) -> Column:
    """A validator that either side lacks does not object; entity tags are compared weakly."""
    plain = lambda tag: F.regexp_replace(F.trim(tag), "^W/", "")
    return F.coalesce(plain(mine) == plain(stored), F.lit(True))


def resolve_revisits(
    records: DataFrame,
    id_col: str = "record_id",
    type_col: str = "record_type",
    url_col: str = "url",
    time_col: str = "captured_at",
    status_col: str = "status",
    headers_col: str = "headers",
    content_col: str = "content",
) -> DataFrame:
    """One row for each record of type ``revisit`` with what it stands for.

    ``outcome`` is ``resolved``; ``no earlier response``; or ``changed``, where
    the entity tag or modification date differs from the stored response. Only
    resolved rows have ``response_id``, ``headers`` (names in lower case: those
    of the response, updated by the permitted ones of the revisit) and
    ``content``. Full responses are records of type ``response`` with status
    200; of several at one time the largest id counts, and one at the very
    time of the revisit is not earlier. Records without address or time never
    match. Repeated revisits each get their row; a response that is stored
    several times with one id and time counts once, with its largest content.

    Addresses are searched by day: within a day by a window, across days over
    one row for each day. So an address with very many records is spread over
    many tasks. Content is joined last, for matched responses only.
    """
    c = lambda name: F.col(f"`{name}`")
    slim = records.select(
        c(id_col).alias("id"), c(type_col).alias("type"), canonical_url(c(url_col)).alias("address"), c(url_col).alias("url"), c(time_col).alias("at"),
        _lower_names(c(headers_col)).alias("headers"), ((c(type_col) == "response") & (c(status_col) == 200)).alias("full"),
    ).where(F.col("full") | (F.col("type") == "revisit"))
    slim = slim.withColumn("day", F.to_date("at"))
    response = F.struct(F.col("at"), F.col("id"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    usable = F.col("full") & F.col("address").isNotNull() & F.col("at").isNotNull()
    # Revisits come before responses of the same time, which are not earlier.
    so_far = Window.partitionBy("address", "day").orderBy("at", "full", "id").rowsBetween(Window.unboundedPreceding, -1)
    same_day = slim.withColumn("found", F.last(F.when(usable, response), ignorenulls=True).over(so_far)).where(F.col("type") == "revisit")
    days = slim.where(F.col("address").isNotNull() & F.col("at").isNotNull()).groupBy("address", "day").agg(F.max(F.when(usable, response)).alias("latest"))
    before = days.select("address", "day", F.last("latest", ignorenulls=True).over(Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    matched = same_day.join(before, ["address", "day"], "left").withColumn("found", F.coalesce("found", "before"))
    agrees = _agree(F.col("headers")["etag"], F.col("found.etag")) & _agree(F.col("headers")["last-modified"], F.col("found.modified"))
    outcome = F.when(F.col("found").isNull() | F.col("address").isNull() | F.col("at").isNull(), "no earlier response").when(agrees, "resolved").otherwise("changed")
    matched = matched.select("id", "url", "address", "at", F.col("headers").alias("own"), outcome.alias("outcome"), F.when(outcome == "resolved", F.col("found.id")).alias("response_id"), F.col("found.at").alias("stored_at"))
    full = records.where((c(type_col) == "response") & (c(status_col) == 200)).select(
        c(id_col).alias("response_id"), c(time_col).alias("stored_at"), _lower_names(c(headers_col)).alias("stored"), c(content_col).alias("content")
    )
    copies = Window.partitionBy("response_id", "stored_at").orderBy(F.desc("content"))
    full = full.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
    news = F.map_filter("own", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(news), name))
    return matched.join(full, ["response_id", "stored_at"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("address").alias("canonical_url"), F.col("at").alias(time_col),
        "outcome", "response_id", F.when(F.col("response_id").isNotNull(), F.map_concat(kept, news)).alias("headers"), "content",
    )

"""Fare quotes: decoding response bodies, choosing the response that counts,
folding its price list into one (low, high) pair per product, and attaching
the fares to posts.

Bodies are parsed once into typed price entries. The winning response per
post is chosen with one shuffle on post_id; folding its list is row-local.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.constants import PRODUCTS
from farelens.session import spread, take_last_of_repeated_keys
from farelens.sources.archive import one_value_sql, wrapped_sql

PRICE_ENTRY = "struct<display_name: string, low_estimate: double, high_estimate: double>"
FARE_MAP = "map<string, struct<low: double, high: double>>"


def with_prices(responses: DataFrame) -> DataFrame:
    """Add ``prices``: the typed price list of a usable response, else NULL.

    Usable: status 200 and a body that is one JSON object whose prices value
    is an array (possibly empty).
    """
    take_last_of_repeated_keys(responses.sparkSession)
    responses = spread(responses)
    candidate = (F.col("status") == 200) & F.expr(one_value_sql("body"))
    parsed = responses.withColumn("_v", F.when(candidate, F.expr(wrapped_sql("body"))))
    prices = F.expr(f"try_variant_get(_v, '$.v.prices', 'array<{PRICE_ENTRY}>')")
    return parsed.withColumn("prices", F.when(F.col("_v").isNotNull(), prices)).drop("_v")


def decode_quotes(responses: DataFrame) -> DataFrame:
    """One row per price entry of usable responses: request_id, pos and fields.

    Unusable responses have NULL prices, which the explode skips; no filter
    is written, because one would be pushed below the spread of the input
    and parse every body in the scan's own tasks.
    """
    decoded = with_prices(responses)
    return decoded.select("request_id", F.posexplode("prices").alias("pos", "e")).select(
        "request_id", F.col("pos").cast("int").alias("pos"),
        F.col("e.display_name").alias("display_name"),
        F.col("e.low_estimate").alias("low_estimate"),
        F.col("e.high_estimate").alias("high_estimate"),
    )


def latest_usable(responses: DataFrame) -> DataFrame:
    """Per post_id, the usable response with the latest requested_at (tie:
    higher request_id), with n_responses = rows for that post, any status."""
    typed = with_prices(responses)
    per_post = Window.partitionBy("post_id")
    order = per_post.orderBy(F.col("prices").isNull().asc(), F.col("requested_at").desc(),
                             F.col("request_id").desc())
    ranked = typed.withColumn("n_responses", F.count(F.lit(1)).over(per_post)).withColumn(
        "_rn", F.row_number().over(order))
    return ranked.where((F.col("_rn") == 1) & F.col("prices").isNotNull()).drop("_rn")


def fold_prices(prices: Column) -> Column:
    """The price list folded into a map name -> (low, high).

    Entries with a missing, NULL or '' name are skipped; when a name repeats,
    the later entry wins even if its estimates are NULL. Names compare
    exactly. The map keeps the order of the winning entries.
    """
    named = F.filter(prices, lambda e: e["display_name"].isNotNull() & (e["display_name"] != ""))
    def last_of_each(named: Column) -> Column:
        last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)),
                                                      lambda x: x["display_name"] == e["display_name"]))
        return F.transform(last, lambda e: F.struct(
            e["display_name"].alias("key"),
            F.struct(e["low_estimate"].alias("low"), e["high_estimate"].alias("high")).alias("value")))

    # The list is bound to a variable, so that it is filtered once and not for every entry.
    entries = F.get(F.transform(F.array(named), last_of_each), 0)
    return F.when(prices.isNotNull(), F.map_from_entries(entries))


def folded_quotes(responses: DataFrame) -> DataFrame:
    """post_id, fares (map product -> (low, high)) of each post's winning response."""
    win = latest_usable(responses)
    return win.select("post_id", fold_prices(F.col("prices")).alias("fares"))


def fold_quotes_long(responses: DataFrame) -> DataFrame:
    """One row per (post_id, product) of the winning response: low, high."""
    return folded_quotes(responses).select("post_id", F.explode("fares").alias("product", "v")).select(
        "post_id", "product", F.col("v.low").alias("low"), F.col("v.high").alias("high"))


def latest_quote_per_post(responses: DataFrame) -> DataFrame:
    """Which response counts for each post, and how many distinct names it lists."""
    win = latest_usable(responses)
    names = F.filter(F.transform("prices", lambda e: e["display_name"]),
                     lambda n: n.isNotNull() & (n != ""))
    return win.select("post_id", "request_id", "requested_at", "n_responses",
                      F.size(F.array_distinct(names)).cast("bigint").alias("n_products"))


def surge_prices(body: Column, products=PRODUCTS) -> Column:
    """array<struct(product, multiplier, high)> of a usable body: each analysed product it lists.

    Of two entries with one name the later counts. A multiplier that is no
    JSON number counts as missing.
    """
    listed = F.call_function("try_variant_get", F.try_parse_json(body), F.lit("$.prices"), F.lit(
        "array<struct<display_name: string, high_estimate: double, surge_multiplier: variant>>"))
    named = F.filter(listed, lambda e: e["display_name"].isin(list(products)))
    number = lambda v: F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"),
                              F.try_variant_get(v, "$", "double"))

    def last_of_each(entries: Column) -> Column:
        last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                        lambda x: x["display_name"] == e["display_name"]))
        return F.transform(last, lambda e: F.struct(
            e["display_name"].alias("product"), number(e["surge_multiplier"]).alias("multiplier"),
            e["high_estimate"].alias("high")))

    # The list is bound to a variable, so that the body is parsed once and not for every entry.
    return F.get(F.transform(F.array(named), last_of_each), 0)


def enrich_with_quotes(posts: DataFrame, folded: DataFrame) -> DataFrame:
    """Left lookup of each post's folded fares; no fares gives an empty map.

    Both sides come out of a shuffle on the post id, so the sort-merge join
    reuses that partitioning.
    """
    joined = posts.join(folded, posts["id"] == folded["post_id"], "left").drop("post_id")
    return joined.withColumn("fares", F.coalesce(F.col("fares"), F.create_map().cast(FARE_MAP)))


def product_pairs(products=PRODUCTS) -> list[Column]:
    """Each analysed product of the column fares as a [low, high] column; NULL when absent."""
    def pair(p: str) -> Column:
        v = F.try_element_at("fares", F.lit(p))
        return F.when(v.isNotNull(), F.array(v["low"], v["high"])).alias(p)
    return [pair(p) for p in products]


def pivot_products(enriched: DataFrame, products=PRODUCTS) -> DataFrame:
    """The id and the analysed products of each enriched post."""
    return enriched.select("id", *product_pairs(products))


def fare_pair(low, high) -> Column:
    """Pack low and high into a two-element array; NULLs stay in place."""
    return F.array(F.col(low) if isinstance(low, str) else low, F.col(high) if isinstance(high, str) else high)

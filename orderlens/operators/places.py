"""Positions of zip prefixes without a geocode, and one name for the spellings of a city."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.warehouse import WAREHOUSE_CTES
from orderlens.session import shared_root

FIVE_DIGITS = "^[0-9]{5}$"


def zip_position_fill(customers: DataFrame, sellers: DataFrame, geography: DataFrame) -> DataFrame:
    """One row per customer or seller prefix, with its own position or that of the nearest known prefix.

    Prefixes of five digits are numbers, and ties go to the smaller one.  There
    are at most 100,000 of them, so they fit in one sorted pass however many
    rows the tables have.  Other prefixes only have a position of their own.
    """
    wanted = (customers.select(F.col("customer_zip_code_prefix").alias("zip"))
              .union(sellers.select("seller_zip_code_prefix")).where("zip IS NOT NULL").distinct())
    known = geography.select(F.col("zip_code_prefix").alias("zip"), "latitude", "longitude").where("zip IS NOT NULL")
    both = wanted.withColumn("wanted", F.lit(True)).join(known.withColumn("known", F.lit(True)), "zip", "full")
    numbers = both.where(F.rlike("zip", F.lit(FIVE_DIGITS))).withColumn("number", F.col("zip").cast("int"))
    at = F.when(F.col("known"), F.struct("number", "zip", "latitude", "longitude"))
    below = F.last(at, ignorenulls=True).over(Window.orderBy("number"))
    above = F.first(at, ignorenulls=True).over(Window.orderBy("number").rowsBetween(0, Window.unboundedFollowing))
    near = numbers.withColumn("below", below).withColumn("above", above)
    lower = F.col("above").isNull() | (F.col("number") - F.col("below.number") <= F.col("above.number") - F.col("number"))
    source = F.when(F.col("below").isNotNull() & lower, F.col("below")).otherwise(F.col("above"))
    found = near.where("wanted").select("zip", source.alias("source")).select("zip", "source.zip", "source.latitude", "source.longitude")
    others = both.where(F.col("wanted") & ~F.rlike("zip", F.lit(FIVE_DIGITS))).select(
        "zip", F.when(F.col("known"), F.col("zip")), "latitude", "longitude")
    return found.union(others).toDF("zip_code_prefix", "source_zip", "latitude", "longitude")


def _letters(city: str | None) -> str | None:
    """Letters and digits in lower case without accents; null if there are none."""
    if city is None:
        return None
    plain = (c for c in unicodedata.normalize("NFD", city.lower()) if not unicodedata.combining(c))
    return "".join(c for c in plain if c.isalnum()) or None


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for links (a, b): the smallest node that can be reached, found in rounds of joins."""
    shared_root(links.sparkSession)
    near = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("group")).checkpoint()
    while True:
        named = groups.select(F.col("node").alias("b"), F.col("group").alias("least"))
        offers = (groups.select("node", F.col("group").alias("least")).union(near.join(named, "b").select("a", "least"))
                  .union(groups.join(named, F.col("group") == F.col("b")).select("node", "least")))
        found = offers.groupBy("node").agg(F.min("least").alias("least")).join(groups, "node").checkpoint()
        groups = found.select("node", F.col("least").alias("group"))
        if found.where("least <> group").isEmpty():
            return groups


def one_edit_apart(names: DataFrame, place: list[str]) -> DataFrame:
    """Pairs (a, b) of different ``letters`` that one edit tells apart and that occur in one ``place``.

    Two such names are equal after leaving out one character of each or of the
    longer one, so they meet in a join on what is left.
    """
    whole = F.struct(F.lit(0).alias("at"), F.lit("").alias("char"), F.col("letters").alias("left"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda n: F.struct(
        n.alias("at"), F.substr("letters", n, F.lit(1)).alias("char"),
        F.concat(F.substr("letters", F.lit(1), n - 1), F.substr("letters", n + 1)).alias("left")))
    variants = names.select(*place, "letters", F.inline(F.concat(F.array(whole), shorter)))
    a, b = variants.alias("a"), variants.alias("b")
    apart = F.abs(F.col("a.at") - F.col("b.at"))
    one_edit = ((F.col("a.at") == 0) | (F.col("b.at") == 0) | (apart == 0)
                | ((apart == 1) & (F.col("a.char") == F.col("b.char"))))  # neighbours swapped
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*place, "left")]
    met = a.join(b, [*same, F.col("a.letters") < F.col("b.letters"), one_edit])
    return met.select(F.col("a.state"), F.col("a.letters").alias("a"), F.col("b.letters").alias("b")).distinct()


def city_name_unify(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per state and spelling of a city, with the most frequent spelling of the same city.

    Spellings belong together if their letters are equal, or one edit apart with
    a zip prefix in common; belonging passes on.  Spellings are counted before
    they are compared, so the work follows the number of different ones.
    """
    def columns(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(f"{name}_state").alias("state"), F.col(f"{name}_city").alias("city"),
                            F.col(f"{name}_zip_code_prefix").alias("zip"))

    places = columns(customers, "customer").union(columns(sellers, "seller")).union(columns(geolocation, "geolocation"))
    counted = places.where("state IS NOT NULL AND city IS NOT NULL").groupBy("state", "city", "zip").agg(F.count(F.lit(1)).alias("rows"))
    letters = F.udf(_letters, "string", useArrow=True)
    cities = counted.groupBy("state", "city").agg(F.sum("rows").alias("rows")).withColumn("letters", letters("city")).where(
        "letters IS NOT NULL").checkpoint()
    names = counted.where("zip IS NOT NULL").join(cities.drop("rows"), ["state", "city"]).select("state", "zip", "letters").distinct()

    def node(name: str) -> Column:
        return F.struct("state", F.col(name).alias("letters"))

    links = one_edit_apart(names.checkpoint(), ["state", "zip"])
    groups = connected(links.select(node("a").alias("a"), node("b").alias("b")))
    grouped = cities.join(groups.select("node.state", "node.letters", F.col("group.letters").alias("group")),
                          ["state", "letters"], "left").withColumn("group", F.coalesce("group", "letters"))
    best = grouped.groupBy("state", "group").agg(F.min(F.struct(-F.col("rows"), "city")).alias("best"))
    return grouped.join(best, ["state", "group"]).select("state", "city", F.col("best.city").alias("city_name"), "rows")


ZIP_POSITION_FILL_SQL = f"""WITH {WAREHOUSE_CTES},
wanted AS (SELECT DISTINCT zip FROM (SELECT customer_zip_code_prefix AS zip FROM clean_customers
                                     UNION ALL SELECT seller_zip_code_prefix FROM clean_sellers) WHERE zip IS NOT NULL),
lenders AS (SELECT * FROM dim_geography WHERE regexp_full_match(zip_code_prefix, '[0-9]{{5}}')),
nearest AS (SELECT zip, zip_code_prefix AS source,
              row_number() OVER (PARTITION BY zip ORDER BY abs(zip::INT - zip_code_prefix::INT), zip_code_prefix) AS place
            FROM wanted CROSS JOIN lenders WHERE regexp_full_match(zip, '[0-9]{{5}}')),
sources AS (SELECT zip, coalesce(g.zip_code_prefix, n.source) AS source
            FROM wanted w LEFT JOIN dim_geography g ON g.zip_code_prefix = zip LEFT JOIN (FROM nearest WHERE place = 1) n USING (zip))
SELECT zip AS zip_code_prefix, source AS source_zip, latitude, longitude
FROM sources LEFT JOIN dim_geography ON zip_code_prefix = source"""

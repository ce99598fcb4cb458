"""The nearest sellers of every category around each postcode."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.casts import strip_spaces
from marketlake.functions.geo import EARTH_RADIUS_KM, haversine_km, zip_prefix
from marketlake.operators.geography import zip_centroids
from marketlake.sources.lake import stored

# Side of the map cells searched in turn, in degrees. Points lie within 40 degrees of each
# other, so the last ring holds them all.
CELL_DEGREES = (0.5, 5.0, 50.0)


def cell(c: str, degrees: float) -> Column:
    return F.floor(F.col(c) / degrees)


def certain_km(lat: Column, degrees: float) -> Column:
    """No point outside the cells around a point is nearer than this."""
    across = F.asin(F.cos(F.radians(lat)) * math.sin(math.radians(degrees)))
    return F.least(F.lit(math.radians(degrees)), across) * EARTH_RADIUS_KM * (1 - 1e-9)


def seller_places(items: DataFrame, products: DataFrame, sellers: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Where each category is sold: the ``k`` smallest seller ids of each postcode, as others
    there can't be among the nearest."""
    category = F.lower(strip_spaces(F.col("product_category_name")))
    goods = products.select("product_id", category.alias("category")).where("category <> ''").distinct()
    sold = items.select("seller_id", "product_id").distinct().join(stored(goods, "product-categories"), "product_id")
    places = sellers.select("seller_id", zip_prefix("seller_zip_code_prefix").alias("zip_prefix")).distinct()
    here = sold.select("seller_id", "category").distinct().join(places, "seller_id").select("category", "zip_prefix", "seller_id")
    first = Window.partitionBy("category", "zip_prefix").orderBy("seller_id")
    few = here.distinct().withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k).drop("_place")
    return few.join(F.broadcast(points), "zip_prefix").select("category", "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))


def nearest_sellers_by_category(items: DataFrame, products: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest sellers of each category for every postcode with a place.

    Postcodes look among the sellers in their own map cell and those around it. Where these
    hold too few, or one outside could be nearer, larger cells are searched. There are at
    most 100,000 postcodes, whatever the number of sellers."""
    points = stored(zip_centroids(geolocation).select("zip_prefix", "lat", "lng"), "postcode-places")
    places = stored(seller_places(items, products, sellers, points, k), "seller-places")
    categories = places.agg(F.collect_set("category")).scalar()
    waiting = points.select("*", F.explode(categories).alias("category"))
    result = []
    nearest = Window.partitionBy("zip_prefix", "category").orderBy("distance_km", "seller_id")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    for degrees in CELL_DEGREES:
        around = waiting.select("*", F.explode(F.transform(steps, lambda s: s + cell("lat", degrees))).alias("y"))
        around = around.select("*", F.explode(F.transform(steps, lambda s: s + cell("lng", degrees))).alias("x"))
        placed = places.select("*", cell("s_lat", degrees).alias("y"), cell("s_lng", degrees).alias("x"))
        km = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
        found = around.join(placed, ["category", "y", "x"]).groupBy("zip_prefix", "category", "lat", "lng", "seller_id").agg(F.min(km).alias("distance_km"))
        ranked = stored(found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k), "nearest-sellers")
        if degrees == CELL_DEGREES[-1]:
            result.append(ranked)
            break
        sure = ranked.where((F.col("rank") == k) & (F.col("distance_km") < certain_km(F.col("lat"), degrees))).select("zip_prefix", "category")
        result.append(ranked.join(sure, ["zip_prefix", "category"], "left_semi"))
        waiting = stored(waiting.join(sure, ["zip_prefix", "category"], "left_anti").select("zip_prefix", "lat", "lng", "category"), "waiting-postcodes")
    all_ranks = result[0]
    for ranks in result[1:]:
        all_ranks = all_ranks.unionByName(ranks)
    return all_ranks.select("zip_prefix", "category", "rank", "seller_id", "distance_km")

"""Places that the weather API knows, and the stored readings that belong to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.names import fold_name
from meteoflow.functions.responses import observation_columns
from meteoflow.operators import responses as RS
from meteoflow.operators.once import evaluate_once


EARTH_RADIUS_KM = 6371.0


def _answers(responses: DataFrame) -> DataFrame:
    """Accepted responses that name their place by id, with its country and position."""
    accepted = RS.classify(responses).where(F.col("reason").isNull()).select(
        "request_id", "city", "fetched_at", "CityName", "body")
    fields = {n: c for n, c in observation_columns(F.try_parse_json("body")).items()
              if n in ("place_id", "country", "lon", "lat")}
    return evaluate_once(accepted.select("request_id", "city", "fetched_at", "CityName", *(c.alias(n) for n, c in fields.items())),
                         list(fields)).where("place_id IS NOT NULL")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere; NULL if a coordinate is NULL or not a finite number."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, F.lit(1.0)).otherwise(half)))
    return F.when(~F.isnan(half), km)


def verify_keys(keys: DataFrame, responses: DataFrame, most_km: float = 50.0) -> DataFrame:
    """Per configured key and place that answered it: how often, how far off, and whether it is the wrong place.

    A place is wrong if its latest response gives another country than the key's, or a
    position more than ``most_km`` from it. Missing countries and positions prove nothing.
    """
    found = _answers(responses).groupBy("city", "place_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max_by(F.struct("country", "lon", "lat"), F.struct("fetched_at", "request_id")).alias("place"))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("place.lat"), F.col("place.lon"))
    other_country = F.lower("country") != F.lower("place.country")
    return keys.select("city_id", "city", "country", "lat", "lon").join(found, "city").withColumn("distance_km", km).select(
        "city_id", "place_id", "city", "responses", F.col("place.country").alias("place_country"), "distance_km",
        (F.coalesce(other_country, F.lit(False)) | F.coalesce(F.col("distance_km") > most_km, F.lit(False))).alias("wrong_place"))


def unify_names(readings: DataFrame) -> DataFrame:
    """Every reading with its city's commonest spelling as ``CityName`` and the name before as ``stored_name``.

    Names that differ in case, accents and spacing only are one city; of equally common
    spellings the first in code-point order is taken. Empty names stay. Spellings are
    folded once per distinct name, and only names that change are joined to the readings.
    """
    names = readings.where(F.col("CityName").isNotNull()).groupBy("CityName").agg(F.count(F.lit(1)).alias("n")).select(
        "CityName", "n", fold_name("CityName").alias("folded")).where("folded <> ''")
    cities = names.groupBy("folded").agg(F.min(F.struct(-F.col("n"), F.col("CityName").alias("name"))).alias("best"))
    changed = names.join(cities, "folded").where("CityName <> best.name").select(
        F.col("CityName").alias("stored_name"), F.col("best.name").alias("name"))
    return readings.withColumnRenamed("CityName", "stored_name").join(changed, "stored_name", "left").select(
        "id", F.coalesce("name", "stored_name").alias("CityName"), "stored_name", "Temperature", "Humidity", "CreationTime")


def named_places(responses: DataFrame) -> DataFrame:
    """``place_id``, ``name``, ``country``, ``lon``, ``lat``: a row per place and name it was returned under.

    A place's country and position are those of its latest accepted response, NULL where that
    has none.
    """
    rows = _answers(responses)
    # One pass: per place and name first, so that a place polled very often is reduced before the shuffle.
    latest = F.max(F.struct("fetched_at", "request_id", "country", "lon", "lat"))
    named = rows.groupBy("place_id", F.col("CityName").alias("name")).agg(latest.alias("r"))
    places = named.groupBy("place_id").agg(F.max("r").alias("r"), F.collect_set("name").alias("names"))
    return places.select("place_id", F.explode_outer("names").alias("name"), "r.country", "r.lon", "r.lat")


def locate(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Every reading with the place its city name means: ``id, CityName, places, place_id, country, lon, lat``.

    Names match whatever their case, accents and spacing. ``places`` counts the places that
    bear the name; with more than one the name alone cannot tell, and the rest is NULL.
    Spellings are folded once per distinct name, not per reading.
    """
    bearers = places.select(fold_name("name").alias("folded"), F.struct("place_id", "country", "lon", "lat").alias("place"))
    index = bearers.where("folded <> ''").groupBy("folded").agg(
        F.count_distinct("place.place_id").alias("places"), F.min("place").alias("place"))
    names = readings.where(F.col("CityName").isNotNull()).select("CityName").distinct().select(
        "CityName", fold_name("CityName").alias("folded")).join(index, "folded").select("CityName", "places", "place")
    only = F.when(F.col("places") == 1, F.col("place"))
    return readings.select("id", "CityName").join(names, "CityName", "left").select(
        "id", "CityName", F.coalesce("places", F.lit(0)).cast("long").alias("places"),
        *(only[c].alias(c) for c in ("place_id", "country", "lon", "lat")))

"""Weather-API responses: validation and extraction of the reading fields.

A landed response is accepted when its body is one JSON object with ``name``,
``main.temp`` and ``main.humidity`` present (an explicit null counts as present),
``main.temp`` a JSON number or null and ``main.humidity`` an integral JSON number
or null. Otherwise the first failing rule names the reject reason:
``no_response`` (no body), ``bad_json``, ``bad_shape`` or ``bad_value``.
The HTTP status is not consulted. Bodies are parsed once into a VARIANT, which
keeps JSON types, so a quoted number is told apart from a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.messages import TIME_FORMAT
from meteoflow.functions.timecols import micros_to_ntz

REASONS = ("no_response", "bad_json", "bad_shape", "bad_value")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | kind.startswith("DECIMAL")


def parsed_columns(body="body") -> dict:
    """The parsed document: a VARIANT, NULL unless the body is one JSON object."""
    b = _col(body)
    # Text behind the object breaks at least one of the two frames around it.
    framed = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"r":'), b, F.lit("}"))).isNotNull()
    return {"_doc": F.when(b.rlike(r"^\s*\{") & framed, F.try_parse_json(b))}


def response_columns(body="body", fetched_at="fetched_at") -> dict:
    """Expressions for ``reason`` and the message fields of one response.

    Use with ``DataFrame.withColumns`` in two steps: first the ``_doc`` column
    from :func:`parsed_columns`, then these.
    """
    doc = F.col("_doc")
    name = F.try_variant_get(doc, "$.name", "variant")
    temp = F.try_variant_get(doc, "$.main.temp", "variant")
    hum = F.try_variant_get(doc, "$.main.humidity", "variant")
    temp_kind = F.schema_of_variant(temp)
    hum_kind = F.schema_of_variant(hum)
    temp_value = F.try_variant_get(temp, "$", "double")
    hum_decimal = F.try_variant_get(hum, "$", "decimal(38,18)")
    hum_integral = (hum_kind.isin(*_INTEGER_TYPES)
                    | (hum_kind.startswith("DECIMAL") & (hum_decimal == F.floor(hum_decimal)))
                    | (hum_kind.isin(*_FLOAT_TYPES) & (F.try_variant_get(hum, "$", "double")
                                                        == F.floor(F.try_variant_get(hum, "$", "double")))))
    hum_value = F.try_variant_get(hum, "$", "int")
    temp_bad = ~F.is_variant_null(temp) & ~_is_number(temp_kind)
    hum_bad = ~F.is_variant_null(hum) & (~hum_integral | hum_value.isNull())
    reason = (F.when(_col(body).isNull(), F.lit("no_response"))
              .when(doc.isNull(), F.lit("bad_json"))
              .when(name.isNull() | temp.isNull() | hum.isNull(), F.lit("bad_shape"))
              .when(temp_bad | hum_bad, F.lit("bad_value")))
    ok = reason.isNull()
    return {
        "reason": reason,
        "CityName": F.when(ok, F.try_variant_get(name, "$", "string")),
        "Temperature": F.when(ok, temp_value),
        "Humidity": F.when(ok, hum_value),
        "CreationTime": F.when(ok, F.date_format(_col(fetched_at), TIME_FORMAT)),
        "condition": F.when(ok, F.try_variant_get(doc, "$.weather[0].main", "string")),
    }


# Columns of an observation that are single values: path in the document and type.
OBSERVATION_FIELDS = {
    "name": ("$.name", "string"), "country": ("$.sys.country", "string"), "lon": ("$.coord.lon", "double"),
    "lat": ("$.coord.lat", "double"), "temp": ("$.main.temp", "double"), "feels_like": ("$.main.feels_like", "double"),
    "pressure": ("$.main.pressure", "double"), "humidity": ("$.main.humidity", "int"),
    "wind_speed": ("$.wind.speed", "double"), "clouds": ("$.clouds.all", "double"),
    "visibility": ("$.visibility", "double"),
}
# Seconds since 1970 at the start of year 1 and at the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def observation_columns(doc: Column) -> dict:
    """Expressions for the columns of an observation; NULL where the document has another JSON type."""
    def typed(value: Column, path: str, kind: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
        fits = {"string": found == "STRING", "long": found.isin(*_INTEGER_TYPES)}.get(kind, _is_number(found))
        return F.when(fits, F.try_variant_get(value, path, kind))

    seconds = typed(doc, "$.dt", "long")
    weather = F.coalesce(F.try_variant_get(doc, "$.weather", "array<variant>"), F.array().cast("array<variant>"))
    return {
        "place_id": typed(doc, "$.id", "long"),
        "observed_at": F.when(seconds.between(FIRST_SECOND, LAST_SECOND), micros_to_ntz(seconds * 1_000_000)),
        **{name: typed(doc, path, kind) for name, (path, kind) in OBSERVATION_FIELDS.items()},
        "conditions": F.array_sort(F.array_distinct(F.array_compact(
            F.transform(weather, lambda w: typed(w, "$.main", "string"))))),
    }

"""Reading messages: encoding to JSON bytes and decoding with reject reasons.

A message is a UTF-8 JSON object with four fields, ``CityName, Temperature,
Humidity, CreationTime``. Decoding checks, in order, and names the first rule
that fails:

``null_value``  the record has no value;
``bad_utf8``    the bytes are not UTF-8;
``bad_json``    the text is not one JSON object (cut short, single quotes, array, HTML);
``bad_shape``   not exactly four fields with distinct names - or, binding by name,
                not exactly the four expected names; among other fields, not each
                of the four names exactly once;
``bad_value``   a non-null value does not convert: Temperature is not a finite
                number or numeric string; Humidity is not a number or numeric
                string, or does not fit an INT after rounding half away from zero;
                CreationTime is not a valid ``yyyy-MM-dd HH:mm:ss`` time; CityName
                is longer than 255 characters.

Fields bind by position (the first value is the city, and so on), by name, or by
name among any other fields.
JSON null stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.schemas import READING_FIELDS

REASONS = ("null_value", "bad_utf8", "bad_json", "bad_shape", "bad_value")
MAX_NAME_LENGTH = 255
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_struct(city="CityName", temperature="Temperature", humidity="Humidity", creation_time="CreationTime") -> Column:
    """The four message fields in their fixed order; the time as ``yyyy-MM-dd HH:mm:ss`` text."""
    t = _col(creation_time)
    return F.struct(
        _col(city).alias("CityName"),
        _col(temperature).cast("double").alias("Temperature"),
        _col(humidity).cast("int").alias("Humidity"),
        F.date_format(t, TIME_FORMAT).alias("CreationTime"),
    )


def encode_message(struct_col: Column) -> Column:
    """UTF-8 JSON bytes of a message; NULL fields are written as JSON null, never dropped."""
    return F.encode(F.to_json(struct_col, {"ignoreNullFields": "false"}), "UTF-8")


def decode_stages(value="value", by: str = "position") -> list:
    """Column expressions decoding a binary message ``value``, as successive stages.

    Apply each stage with ``withColumns`` in order; each stage refers to columns
    made by earlier ones, so the JSON is parsed once per record. The last stage
    adds the four typed fields (NULL when rejected) and ``reason``; the helper
    columns all start with ``_m_``.
    """
    if by not in ("position", "name", "name among others"):
        raise ValueError("by must be 'position', 'name' or 'name among others'")
    raw = _col(value)
    text = F.col("_m_text")
    entries = F.col("_m_entries")
    stage1 = {"_m_text": raw.cast("string")}
    options = {"allowSingleQuotes": "false"}
    # The parsed map keeps the fields in document order and keeps repeated
    # names, so it alone gives both the field names and the values by position.
    stage2 = {
        "_m_utf8": F.is_valid_utf8(text),
        "_m_array": F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", options),
    }
    # Parsers stop after the first value, so text behind an object shows only in a
    # frame: an array must close with one element, and where the text itself has a
    # closing bracket, the object must also fit as a field of another.
    framed = F.size(F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))) == 1
    only_one = (F.size("_m_array") == 1) & (~F.contains(text, F.lit("]")) | F.coalesce(framed, F.lit(False)))
    stage_object = {"_m_entries": F.when(only_one, F.get("_m_array", F.lit(0)))}
    names = F.map_keys(entries)
    distinct_four = (F.size(entries) == 4) & (F.size(F.array_distinct(names)) == 4)
    if by != "position":
        expected = F.array(*[F.lit(x) for x in sorted(READING_FIELDS)])
        if by == "name":
            shape_ok = distinct_four & (F.array_sort(names) == expected)
        else:
            shape_ok = F.array_sort(F.filter(names, lambda n: F.array_contains(expected, n))) == expected
        texts = [F.try_element_at(entries, F.lit(name)) for name in READING_FIELDS]
    else:
        shape_ok = distinct_four
        values = F.map_values(entries)
        texts = [F.try_element_at(values, F.lit(i + 1)) for i in range(4)]
    stage3 = {"_m_shape": shape_ok, "_m_city": texts[0], "_m_temp": texts[1], "_m_hum": texts[2],
              "_m_time": texts[3]}
    city_t, temp_t, hum_t, time_t = (F.col(c) for c in ("_m_city", "_m_temp", "_m_hum", "_m_time"))
    stage4 = {
        "_m_t": F.when(temp_t.rlike(NUMERIC_TEXT), temp_t.try_cast("double")),
        "_m_h": F.when(hum_t.rlike(NUMERIC_TEXT), F.round(hum_t.try_cast("decimal(38,18)"), 0).try_cast("int")),
        "_m_ct": F.when(time_t.rlike(TIME_TEXT), time_t.try_cast("timestamp_ntz")),
    }
    temperature, humidity, ctime = F.col("_m_t"), F.col("_m_h"), F.col("_m_ct")
    temp_ok = temp_t.isNull() | (temperature.isNotNull() & ~F.isnan(temperature)
                                 & (F.abs(temperature) != F.lit(float("inf"))))
    values_ok = (temp_ok & (hum_t.isNull() | humidity.isNotNull()) & (time_t.isNull() | ctime.isNotNull())
                 & (city_t.isNull() | (F.char_length(city_t) <= F.lit(MAX_NAME_LENGTH))))
    stage5 = {"reason": (F.when(raw.isNull(), F.lit("null_value"))
                         .when(~F.col("_m_utf8"), F.lit("bad_utf8"))
                         .when(entries.isNull(), F.lit("bad_json"))
                         .when(~F.col("_m_shape"), F.lit("bad_shape"))
                         .when(~values_ok, F.lit("bad_value")))}
    ok = F.col("reason").isNull()
    stage6 = {"CityName": F.when(ok, city_t), "Temperature": F.when(ok, temperature),
              "Humidity": F.when(ok, humidity), "CreationTime": F.when(ok, ctime)}
    return [stage1, stage2, stage_object, stage3, stage4, stage5, stage6]


HELPER_PREFIX = "_m_"

"""Producer and consumer log files: recovering sent messages and summarizing errors.

A producer logs each message before sending it as
``WARNING:root:Message to be sent: {...}`` where ``{...}`` is the Python
``repr`` of a dict. The dict is matched by a regular expression inside the JVM;
only string literals that contain a backslash escape are decoded in Python,
in Arrow batches.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.messages import NUMERIC_TEXT, TIME_TEXT
from meteoflow.operators import ordered
from meteoflow.operators.once import evaluate_once
from meteoflow.schemas import READING_FIELDS

SENT_PREFIX = "WARNING:root:Message to be sent: "
RECEIVED_PREFIX = "WARNING:root:Key: "
ERROR_PREFIX = "ERROR:"
TRACEBACK_START = "Traceback (most recent call last):"

_STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_NUMBER = r"-?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_VALUE = rf"{_STRING}|None|{_NUMBER}"
_ENTRY = rf"\s*({_STRING})\s*:\s*({_VALUE})\s*"
DICT_LITERAL = r"^\{" + ",".join([_ENTRY] * 4) + r"\}$"
ENTRY = rf"({_STRING})\s*:\s*({_VALUE})"


def _literal(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, str) else None


@F.pandas_udf(T.StringType())
def python_string_literal(literals: pd.Series) -> pd.Series:
    """Decode Python string literals (quotes and escapes) to their text."""
    return literals.map(_literal)


def sent_messages(lines: DataFrame) -> DataFrame:
    """Messages recovered from producer lines, typed; ``parsed`` is false for lines that fail."""
    sent = lines.where(F.col("line").startswith(SENT_PREFIX)).select(
        "file", "line_no", F.substring("line", len(SENT_PREFIX) + 1, 1 << 30).alias("_d"))
    # One pass checks the whole dict; two passes list its keys and values in order.
    m = sent.withColumn("_match", F.col("_d").rlike(DICT_LITERAL)).withColumns({
        "_keys": F.regexp_extract_all("_d", F.lit(ENTRY), F.lit(1)),
        "_vals": F.regexp_extract_all("_d", F.lit(ENTRY), F.lit(2))})
    m = m.withColumns({**{f"_k{i}": F.try_element_at("_keys", F.lit(i + 1)) for i in range(4)},
                       **{f"_v{i}": F.try_element_at("_vals", F.lit(i + 1)) for i in range(4)}})
    # Decode each literal: plain strings by stripping quotes, escaped ones in Python.
    decoded = {}
    for i in range(4):
        for kind in ("k", "v"):
            c = F.col(f"_{kind}{i}")
            quoted = c.rlike(r"^['\"]")
            plain = F.expr(f"substring(_{kind}{i}, 2, char_length(_{kind}{i}) - 2)")
            escaped = quoted & c.contains("\\")
            # Python sees only the escaped literals; every other row passes NULL.
            decoded[f"_{kind}{i}s"] = F.when(escaped, python_string_literal(F.when(escaped, c))).when(quoted, plain)
            decoded[f"_{kind}{i}q"] = quoted
    m = m.withColumns(decoded)
    names = F.array(*[F.col(f"_k{i}s") for i in range(4)])
    keys_ok = F.col("_match") & (F.array_sort(names) == F.array(*[F.lit(x) for x in sorted(READING_FIELDS)]))

    def value_of(field: str):
        text = F.lit(None).cast("string")
        quoted = F.lit(None).cast("boolean")
        for i in range(3, -1, -1):
            hit = F.col(f"_k{i}s") == F.lit(field)
            raw = F.col(f"_v{i}")
            text = F.when(hit, F.when(F.col(f"_v{i}q"), F.col(f"_v{i}s")).when(raw != F.lit("None"), raw)).otherwise(text)
            quoted = F.when(hit, F.col(f"_v{i}q")).otherwise(quoted)
        return text

    city_t, temp_t, hum_t, time_t = (value_of(f) for f in READING_FIELDS)
    temp = F.when(temp_t.rlike(NUMERIC_TEXT), temp_t.try_cast("double"))
    hum = F.when(hum_t.rlike(NUMERIC_TEXT), F.round(hum_t.try_cast("decimal(38,18)"), 0).try_cast("int"))
    ctime = F.when(time_t.rlike(TIME_TEXT), time_t.try_cast("timestamp_ntz"))
    values_ok = ((temp_t.isNull() | temp.isNotNull()) & (hum_t.isNull() | hum.isNotNull())
                 & (time_t.isNull() | ctime.isNotNull()))
    out = m.select("file", "line_no", city_t.alias("CityName"), temp.alias("Temperature"),
                   hum.alias("Humidity"), ctime.alias("CreationTime"), (keys_ok & values_ok).alias("parsed"))
    return evaluate_once(out, ["CityName", "Temperature", "Humidity", "CreationTime", "parsed"])


def replay_send_log(lines: DataFrame) -> DataFrame:
    """Typed rows of every producer line that logged a message and parses."""
    return sent_messages(lines).where("parsed").drop("parsed")


def log_error_summary(lines: DataFrame) -> DataFrame:
    """Per log file: lines, sent and received messages, errors, tracebacks and exception types.

    A traceback ends at the first later line that does not begin with white
    space; that line names the exception before ': '.
    """
    line = F.col("line")
    counts = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(line.startswith(SENT_PREFIX), 1)).alias("sent"),
        F.count(F.when(line.startswith(RECEIVED_PREFIX), 1)).alias("received"),
        F.count(F.when(line.startswith(ERROR_PREFIX), 1)).alias("errors"),
        F.count(F.when(line == F.lit(TRACEBACK_START), 1)).alias("tracebacks"))
    heads = lines.where(~line.rlike(r"^\s")).select("file", "line_no", "line")
    prev = ordered.previous_rows(heads, ["file"], [F.col("line_no").asc()], F.col("line_no"), ["line"], 1, "_prev")
    ends = prev.where(F.get(F.col("_prev"), 0)["line"] == F.lit(TRACEBACK_START))
    kinds = ends.groupBy("file").agg(F.array_sort(F.collect_set(F.substring_index("line", ": ", 1))).alias("_types"))
    joined = counts.join(kinds, "file", "left")
    return joined.select("file", "lines", "sent", "received", "errors", "tracebacks",
                         F.coalesce("_types", F.array().cast("array<string>")).alias("exception_types"))

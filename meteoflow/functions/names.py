"""City names: request addresses and spelling comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BASE_URL = "http://weather.invalid/v1/current"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def config_name(city) -> Column:
    """A configured key read as meant: '+' stands for a space, outer white space removed."""
    spaced = F.regexp_replace(_col(city), r"\+", " ")
    return F.regexp_replace(spaced, r"(?U)^\s+|\s+$", "")


def percent_encode(text) -> Column:
    """UTF-8 percent-encoding keeping only ASCII letters, digits and '-', '_', '.', '~'.

    Spark's ``url_encode`` is form encoding; three substitutions turn it into this
    form: a space becomes %20 instead of '+', '*' becomes %2A, and '~' stays.
    """
    form = F.url_encode(_col(text))
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def request_url(city, base: str = DEFAULT_BASE_URL) -> Column:
    """Request address for one key, without the API key."""
    return F.concat(F.lit(base), F.lit("?q="), percent_encode(config_name(city)))


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    text = unicodedata.normalize("NFKD", name.replace("+", " "))
    text = "".join(ch for ch in text if not unicodedata.combining(ch)).lower()
    return " ".join(text.split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Spelling key of a place name: '+' as space, compatibility decomposition with
    combining marks removed, lower case, white space trimmed and collapsed.

    Spark has no Unicode normalization function, so this runs as an Arrow-batched
    Python function; callers apply it to distinct names only.
    """
    return names.map(_fold)

"""Quality rules for texts: a table of thresholds, compiled into one Spark projection.

Each rule bounds the ratio of two measures of a text. All measures and rules are
built-in Spark expressions over the text column, so nothing is shuffled and no
Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.once import evaluate_once

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the of and to in is that it for on with as was are this by be have from or a an at not "
              "le la les de des du et un une est que qui en dans pour par sur au il elle pas "
              "der die das und ist den von zu mit sich auf nicht ein eine im dem als "
              "el los las y se del por con para una su al lo como o").split()


@dataclass(frozen=True)
class Rule:
    """``measure / per`` must lie between ``least`` and ``most``."""

    name: str
    measure: str
    per: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=20),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", most=0.9),
    Rule("stuttering", "n_same_as_last", "n_words", most=0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.6),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def covered_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs more than once, each word counted once."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = let(pairs, lambda p: F.sort_array(F.filter(F.transform(p, lambda e, k: F.when(
        F.coalesce(e["h"] == F.get(p, k - 1)["h"], F.lit(False))
        | F.coalesce(e["h"] == F.get(p, k + 1)["h"], F.lit(False)), e["i"])), lambda i: i.isNotNull())))
    return let(places, lambda at: F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n))


def measure(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the counts that rules refer to; a null text counts as empty.

    Arrays that several counts use are columns of their own, so that they are made
    once and read by compiled code.
    """
    parts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", "text", F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"))
    windows = F.when(F.size("words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    counted = parts.select("*", windows.alias("windows"), F.array_join("words", "").alias("dense"))
    # Most texts have neither symbols nor repeated windows; only the others are searched for them.
    without = lambda chars: F.when(F.col("dense").rlike(f"[{chars}]"), F.length("dense") - F.length(
        F.translate("dense", chars, ""))).otherwise(0)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("dense"),
        "n_symbols": without(SYMBOLS),
        "n_exclamations": without("!"),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
        "n_same_as_last": F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(
            covered_words(F.col("windows"))),
    }
    # A filter on a count must not be moved below: it would make the arrays anew for every word.
    return evaluate_once(counted.select("doc_id", *(c.cast("long").alias(name) for name, c in counts.items())),
                         list(counts))


def apply_rules(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rules: tuple[Rule, ...] = RULES,
                min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``failed_rules`` and ``kept``, one row per row of ``docs``.

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``max_repeated_percent`` of their words in repeated windows. ``kept`` needs that
    and every rule to pass. A null or empty text has no words and fails. Repeated
    rows are judged alike; other columns are ignored.
    """
    found = measure(docs, text, doc_id)
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(
        ~(F.col(r.measure) / F.greatest(F.col(r.per), F.lit(1))).between(r.least, r.most), F.lit(r.name))
        for r in rules)))
    return found.withColumn("base_failed", base).withColumn("failed_rules", broken).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))

"""Compare two sources of readings by content, counting copies on each side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators import messages as MSG
from meteoflow.operators import ordered
from meteoflow.schemas import READING_FIELDS


def content_count_diff(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """One row per reading content whose number of copies differs between the sides.

    Both sides are unioned with a side marker and grouped once on the four fields,
    so NULL matches NULL and no join (and no join skew) is involved.
    """
    a = left.select(*READING_FIELDS, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = right.select(*READING_FIELDS, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    counts = a.unionByName(b).groupBy(*READING_FIELDS).agg(
        F.sum("_a").cast("long").alias(left_name), F.sum("_b").cast("long").alias(right_name))
    return counts.where(F.col(left_name) != F.col(right_name))


def missing_copies(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The accepted records that ``stored`` lacks, comparing contents copy by copy.

    Of each content, as many records as are stored count as stored already, the first
    in (partition, offset) order. Only contents with some copies stored need ranking.
    """
    short = content_count_diff(records, stored, "_there", "_here").where("_there > _here").drop("_there")
    rows = ordered.join_on_keys(records.select("partition", "offset", *READING_FIELDS), short, READING_FIELDS, "inner")
    partly = MSG.assign_dense_ids(rows.where("_here > 0"), out="_place")
    ranked = ordered.row_number(partly, READING_FIELDS, [F.col("_place").asc()], F.col("_place"), "_copy")
    return rows.where("_here = 0").drop("_here").unionByName(
        ranked.where("_copy > _here").select("partition", "offset", *READING_FIELDS))

"""A second scorer for conversions that the first one failed or scored badly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.operators.attribution import ATTRIBUTION_COLUMNS
from touchpoints.operators.quality import weight_violations


def sound_conversions(credit: DataFrame, journeys: DataFrame) -> DataFrame:
    """``conv_id`` of conversions whose credit covers their journey.

    Each distinct session of the journey must have exactly one row with a weight, no
    other session may have one, and the weights must sum to 1 within the usual
    tolerance. ``journeys`` has one row or more per ``conv_id`` and ``session_id``.
    """
    named = credit.select("conv_id", "session_id", F.lit(0).alias("expected"), F.lit(1).alias("named"), F.col("ihc").isNull().cast("int").alias("blank"))
    expected = journeys.select("conv_id", "session_id", F.lit(1).alias("expected"), F.lit(0).alias("named"), F.lit(0).alias("blank"))
    sessions = named.unionByName(expected).groupBy("conv_id", "session_id").agg(
        (F.max("expected") == 1).alias("expected"), (F.sum("named") == 1).alias("once"), (F.max("blank") == 0).alias("weighed")
    )
    covered = sessions.groupBy("conv_id").agg(F.every(F.expr("expected AND once AND weighed")).alias("covered")).where("covered")
    return covered.select("conv_id").join(weight_violations(credit), "conv_id", "left_anti")


def credit_with_fallback(first: DataFrame, second: DataFrame, sound: DataFrame) -> DataFrame:
    """``first``'s rows for ``sound`` conversions and ``second``'s rows for all its others, never a mix."""
    kept = first.join(sound, "conv_id", "left_semi").select(*ATTRIBUTION_COLUMNS)
    return kept.unionByName(second.join(sound, "conv_id", "left_anti").select(*ATTRIBUTION_COLUMNS))

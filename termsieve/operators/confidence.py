"""Compute and apply per-category margin thresholds that meet a target precision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.plans.joins import broadcast_if_small
from termsieve.plans.scratch import materialize

_BANDS_PER_UNIT = 1024


def margin_thresholds(predictions: DataFrame, min_precision_pct: int = 90) -> DataFrame:
    """Return ``(prediction, threshold)``: each category's lowest margin cutoff that meets the target precision.

    Tied margins are counted together, and categories with no qualifying cutoff are omitted. To avoid sorting a
    whole category in one task, cumulative sums are computed within narrow margin bands and then across bands.
    """
    is_correct = F.col("category") == F.col("prediction")
    margins = predictions.groupBy("prediction", "margin").agg(
        (100 * F.count_if(is_correct) - min_precision_pct * F.count("*")).alias(
            "surplus"
        )
    )
    margins = materialize(
        margins.withColumn("band", F.floor(F.col("margin") * _BANDS_PER_UNIT))
    )
    higher_bands = (
        Window.partitionBy("prediction")
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bands = margins.groupBy("prediction", "band").agg(F.sum("surplus").alias("surplus"))
    bands = bands.select(
        "prediction",
        "band",
        F.zeroifnull(F.sum("surplus").over(higher_bands)).alias("carried"),
    )
    band_cumsum = F.sum("surplus").over(
        Window.partitionBy("prediction", "band").orderBy(F.desc("margin"))
    )
    totals = margins.join(bands, ["prediction", "band"]).withColumn(
        "total", F.col("carried") + band_cumsum
    )
    return (
        totals.filter(F.col("total") >= 0)
        .groupBy("prediction")
        .agg(F.min("margin").alias("threshold"))
    )


def apply_margin_thresholds(predictions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add a nullable ``threshold`` column and an ``accepted`` flag for predictions whose margin meets it."""
    thresholds = materialize(thresholds)
    joined = predictions.join(
        broadcast_if_small(thresholds, thresholds.count()), "prediction", "left"
    )
    is_accepted = F.coalesce(F.col("margin") >= F.col("threshold"), F.lit(False))
    return joined.select(
        *predictions.columns, "threshold", is_accepted.alias("accepted")
    )

"""Probability calibration metrics. A model can rank well and still overestimate every risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellwork.evaluation.scores import RUN_KEY


def score_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compare the predicted ``mean_risk`` with the observed ``ltu_rate`` per run and non-empty ``risk_band``.

    Bands are equal-width bins over [0, 1] that are numbered from 1 and include their lower bound. Out-of-range scores
    go to the first or last band. Each row also has two run-level metrics: ``calibration_error`` (expected calibration
    error, weighted by band size) and ``brier_score`` (mean squared error). Scores are aggregated once and never sorted.
    """
    if bands < 1:
        raise ValueError("There must be at least one band.")
    prob = F.col("prob")
    label = F.col("ltu").cast("int")
    band = (
        F.floor(F.least(F.greatest(prob * bands, F.lit(0)), F.lit(bands - 1))).cast(
            "int"
        )
        + 1
    )
    band_stats = scored.groupBy(*RUN_KEY, band.alias("risk_band")).agg(
        F.count("*").alias("spells"),
        F.avg(prob).alias("mean_risk"),
        F.avg(label).alias("ltu_rate"),
        F.sum((prob - label) ** 2).alias("squared_errors"),
    )
    window = Window.partitionBy(*RUN_KEY)
    band_error = F.col("spells") * F.abs(F.col("mean_risk") - F.col("ltu_rate"))
    run_size = F.sum("spells").over(window)
    errors = {"calibration_error": band_error, "brier_score": F.col("squared_errors")}
    mean_errors = {
        name: F.sum(error).over(window) / run_size for name, error in errors.items()
    }
    return band_stats.withColumns(mean_errors).drop("squared_errors")

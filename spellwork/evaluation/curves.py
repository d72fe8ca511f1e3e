"""Exact evaluation curves over all scores in a run. Scores are never binned, and inputs should be materialized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellwork.evaluation.metrics import Cutoff, metrics_at_k
from spellwork.evaluation.scores import RUN_KEY, scan_by_risk
from spellwork.operators.ordered import key_total, next_value, row_number, running_count


def _with_cumulative_counts(scored: DataFrame) -> DataFrame:
    """Add each spell's rank, cumulative true positives, run totals and the next score in descending risk order."""
    return scan_by_risk(
        scored.select(*RUN_KEY, "application_id", "prob", "ltu"),
        flagged=row_number(),
        hits=running_count(F.col("ltu")),
        size=key_total(F.lit(1)),
        positives=key_total(F.col("ltu").cast("int")),
        next_prob=next_value("prob"),
    )


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and the fraction of spells flagged at each distinct score threshold in each run."""
    thresholds = _with_cumulative_counts(scored).filter(
        ~F.col("prob").eqNullSafe(F.col("next_prob"))
    )
    return thresholds.select(
        *RUN_KEY,
        "flagged",
        F.col("prob").alias("threshold"),
        (F.col("hits") / F.col("flagged")).alias("precision_flagged"),
        F.try_divide("hits", "positives").alias("recall_flagged"),
        (F.col("flagged") / F.col("size")).alias("population_share"),
    )


def roc_auc(scored: DataFrame, k: int) -> DataFrame:
    """Compute each run's ROC AUC for its scores (``auc``) and for its top-k flags (``auc_top_<k>``).

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half. It is derived
    from the cumulative positive count at each score, which avoids generating the pairs.
    """
    ltu = F.col("ltu")
    in_top_k = F.col("flagged") <= k
    counts_by_score = (
        _with_cumulative_counts(scored)
        .groupBy(*RUN_KEY, "prob")
        .agg(
            F.count_if(ltu).alias("positives"),
            F.count_if(~ltu).alias("negatives"),
            (F.count_if(~ltu) * (F.max("hits") - F.count_if(ltu) / 2)).alias(
                "ordered_pairs"
            ),
            F.count_if(ltu & in_top_k).alias("top_positives"),
            F.count_if(~ltu & in_top_k).alias("top_negatives"),
        )
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    true_positive_rate = F.try_divide(F.sum("top_positives"), positives)
    false_positive_rate = F.try_divide(F.sum("top_negatives"), negatives)
    return counts_by_score.groupBy(*RUN_KEY).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum("ordered_pairs"), positives.cast("double") * negatives
        ).alias("auc"),
        ((1 + true_positive_rate - false_positive_rate) / 2).alias(f"auc_top_{k}"),
    )


def precision_at_k_curve(scored: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute precision, base rate and fraction flagged per run and k, plus per-model mean precision and base rate."""
    size = F.col("flagged") + F.col("fn") + F.col("tn")
    points = metrics_at_k(scored, [Cutoff(k) for k in k_values]).select(
        *RUN_KEY,
        "k_value",
        F.col("precision").alias("precision_at_k"),
        ((F.col("tp") + F.col("fn")) / size).alias("base_rate"),
        (F.col("flagged") / size).alias("population_share"),
    )
    window = Window.partitionBy("model_id", "k_value")
    return points.withColumns(
        {
            "mean_precision": F.avg("precision_at_k").over(window),
            "mean_base_rate": F.avg("base_rate").over(window),
        }
    )

"""Confusion matrix counts and derived metrics for each run.

Inputs are scored spells with the run key, ``application_id``, ``prob``, ``ltu`` and, for subsets,
``months_in_system``. Functions that rank read their input more than once, so materialize it first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.evaluation.scores import RUN_KEY, risk_sort_order, scan_by_risk
from spellwork.evaluation.subsets import (
    SUBSET_KEY,
    Subset,
    members_and_totals,
    subset_figures,
)
from spellwork.functions.columns import explode_rows, alias_columns
from spellwork.operators.counting import melt
from spellwork.operators.ordered import key_total, row_number, scan, top_per_key

NUMBER, PERCENT = CUTOFF_TYPES = ("number", "percent")
CONFUSION_CLASSES = ("TP", "FP", "FN", "TN")
METRICS = ("precision", "recall", "accuracy")


@dataclass(frozen=True)
class Cutoff:
    """Top-k cutoff for flagging the highest-risk spells: a fixed ``number``, or a ``percent`` rounded up."""

    value: int
    type: str = NUMBER

    def __post_init__(self) -> None:
        if self.type not in CUTOFF_TYPES:
            raise ValueError(
                f"Unknown cutoff type {self.type!r}; use one of {CUTOFF_TYPES}."
            )
        if not isinstance(self.value, int) or self.value < 0:
            raise ValueError(
                f"A cutoff must be a whole number of at least 0, but got {self.value!r}."
            )

    def flagged(self, size: Column) -> Column:
        """Return the number of spells to flag out of ``size``, capped at ``size``."""
        return F.least(
            size,
            (
                F.lit(self.value)
                if self.type == NUMBER
                else F.ceil(size * self.value / 100)
            ),
        )


def confusion_metrics(
    size: Column, positives: Column, flagged: Column, true_positives: Column
) -> dict[str, Column]:
    """Return the confusion matrix counts, precision, recall and accuracy. Ratios with a zero denominator are null."""
    true_negatives = size - positives - flagged + true_positives
    return {
        "tp": true_positives,
        "fp": flagged - true_positives,
        "fn": positives - true_positives,
        "tn": true_negatives,
        "precision": F.try_divide(true_positives, flagged),
        "recall": F.try_divide(true_positives, positives),
        "accuracy": F.try_divide(true_positives + true_negatives, size),
    }


def _confusion_at_cutoffs(
    scored: DataFrame, totals: DataFrame, keys: Sequence[str], cutoffs: Sequence[Cutoff]
) -> DataFrame:
    """Compute confusion metrics per group and cutoff from scored rows and each group's ``size`` and ``positives``.

    Fixed cutoffs need only each group's top rows. Percent cutoffs scale with group size, so they need a full ranking.
    """
    scored = scored.select(*keys, "application_id", "prob", "ltu")
    if all(cutoff.type == NUMBER for cutoff in cutoffs):
        max_k = max(cutoff.value for cutoff in cutoffs)
        ranked = top_per_key(
            scored, keys, risk_sort_order(), max_k, "list_rank"
        ).withColumn("ranked", F.lit(max_k))
    else:
        ranked = scan(
            scored,
            keys,
            risk_sort_order(),
            list_rank=row_number(),
            ranked=key_total(F.lit(1)),
        )
    cutoff_structs = []
    for cutoff in cutoffs:
        true_positives = F.count_if(
            F.col("ltu") & (F.col("list_rank") <= cutoff.flagged(F.col("ranked")))
        )
        fields = {
            "k_type": cutoff.type,
            "k_value": cutoff.value,
            "flagged": cutoff.flagged(F.sum("size")),
        }
        cutoff_structs.append(
            F.struct(*alias_columns(fields), true_positives.alias("hits"))
        )
    return (
        ranked.unionByName(totals, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                {
                    "size": F.sum("size"),
                    "positives": F.sum("positives"),
                    "outcomes": F.array(*cutoff_structs),
                }
            )
        )
        .select(*keys, "size", "positives", F.inline("outcomes"))
        .withColumns(
            confusion_metrics(
                F.col("size"), F.col("positives"), F.col("flagged"), F.col("hits")
            )
        )
        .drop("hits")
    )


def metrics_at_k(scored: DataFrame, cutoffs: Sequence[Cutoff]) -> DataFrame:
    """Compute confusion counts, precision, recall and accuracy per run and cutoff. Each run is ranked only once."""
    totals = scored.groupBy(*RUN_KEY).agg(
        F.count("*").alias("size"), F.count_if("ltu").alias("positives")
    )
    return _confusion_at_cutoffs(scored, totals, RUN_KEY, cutoffs).drop(
        "size", "positives"
    )


def evaluation_grid(
    scored: DataFrame, subsets: Sequence[Subset], cutoffs: Sequence[Cutoff]
) -> DataFrame:
    """Return one row per run, subset, cutoff and ``metric`` with its ``value``, ranking within each subset."""
    metric_rows = explode_rows(
        {"metric": metric, "value": F.col(metric)} for metric in METRICS
    )
    subset_metrics = _confusion_at_cutoffs(
        *members_and_totals(scored, subsets), SUBSET_KEY, cutoffs
    )
    return subset_metrics.select(
        *SUBSET_KEY, *subset_figures(), "k_type", "k_value", metric_rows
    )


def confusion_class(is_flagged: Column) -> Column:
    """Classify a spell as ``TP``, ``FP``, ``FN`` or ``TN`` from its predicted flag and ``ltu`` label."""
    ltu = F.col("ltu")
    return (
        F.when(is_flagged & ltu, "TP")
        .when(is_flagged, "FP")
        .when(ltu, "FN")
        .otherwise("TN")
    )


def flag_top_k(scored: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Add ``list_rank`` and, for each k, an ``in_top_<k>`` flag marking exactly the k highest-risk spells per run."""
    ranked = scan_by_risk(scored, list_rank=row_number())
    return ranked.withColumns(
        {f"in_top_{k}": F.col("list_rank") <= k for k in k_values}
    )


def confusion_labels(scored: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Add ``list_rank`` and, for each k, the spell's confusion class as ``class_at_<k>``."""
    class_cols = {
        f"class_at_{k}": confusion_class(F.col(f"in_top_{k}")) for k in k_values
    }
    return flag_top_k(scored, k_values).select(
        *scored.columns, "list_rank", *alias_columns(class_cols)
    )


def errors_by_group(
    scored: DataFrame, k_values: Sequence[int], attributes: Sequence[str]
) -> DataFrame:
    """Compute each confusion class's share of spells per attribute value. Top-k flags are set across the whole run."""
    rows_per_k = explode_rows(
        {"k_value": k, "class": F.col(f"class_at_{k}")} for k in k_values
    )
    classified = confusion_labels(scored, k_values).select(
        *RUN_KEY, *attributes, rows_per_k
    )
    shares = {
        f"{name.lower()}_share": F.count_if(F.col("class") == name) / F.count("*")
        for name in CONFUSION_CLASSES
    }
    return (
        melt(classified, attributes, keep=[*RUN_KEY, "k_value", "class"])
        .groupBy(*RUN_KEY, "k_value", "attribute", "attribute_value")
        .agg(F.count("*").alias("spells"), *alias_columns(shares))
    )


def threshold_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    """Compute each run's confusion metrics for ``prob >= threshold`` and its majority-class baseline accuracy."""
    size = F.count("*")
    positives = F.count_if("ltu")
    is_flagged = F.col("prob") >= threshold
    metrics = confusion_metrics(
        size, positives, F.count_if(is_flagged), F.count_if(is_flagged & F.col("ltu"))
    )
    baseline = F.greatest(positives, size - positives) / size
    return scored.groupBy(*RUN_KEY).agg(
        *alias_columns(metrics), baseline.alias("baseline_accuracy")
    )

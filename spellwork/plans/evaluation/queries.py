"""Metrics, curves and comparisons for the runs whose scores are stored in ``model_scores``."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spellwork.evaluation import calibration, curves, metrics, scores
from spellwork.evaluation.metrics import PERCENT, Cutoff
from spellwork.evaluation.scores import RUN_KEY
from spellwork.functions.columns import ColumnOrName
from spellwork.journeys.register import Register
from spellwork.operators.counting import rate_by_group
from spellwork.operators.filters import filter_by_values
from spellwork.plans.standard import (
    AUDITED_ATTRIBUTES,
    CASE_LIST_LENGTHS,
    LTU_RATE_COLUMNS,
)
from spellwork.runtime import materialize, new_work_dir
from spellwork.sources.tables import ParquetTables, read_table

_SUBSETS = ()
_CUTOFFS = tuple(Cutoff(k) for k in (50, 100, 1000, 2000))

_GRID_KEY = (*RUN_KEY, "subset_type", "subset_cutoff", "k_value", "metric")

_COMPARISON_FILTERS = {
    "k_value": [50],
    "subset_cutoff": [6],
    "experiment": ["quarterly_review.json", "forest_sweep.json", "quick_look.json"],
}
_ACTION_DATES = (date(2015, 10, 30), date(2016, 1, 30), date(2016, 4, 30))


def scored_spells(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the stored scores of clean spells, with each spell's time in the system and eventual outcome."""
    spells = Register.in_folder(spark, data_dir).spells_with_exits()
    return scores.scores_with_outcomes(
        read_table(spark, data_dir, "model_scores"), spells, attributes
    )


def _materialize_scored_spells(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    return materialize(scored_spells(spark, data_dir, attributes).drop("ref_date"))


def risk_list(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = scores.RISK_LIST_COLUMNS,
    filters: Mapping[str, Sequence[Any]] | None = None,
    order: Sequence[ColumnOrName] | None = None,
    page: int | None = None,
) -> DataFrame:
    """Return the ranked, paginated list of at-risk people used by counsellors."""
    tables = ParquetTables(spark, data_dir)
    return scores.risk_list(
        tables.scan("model_scores"),
        tables.scan("application"),
        columns,
        filters,
        order,
        page,
    )


def ltu_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's long-term unemployment rate by months in the system, to show how much risk tenure explains."""
    return rate_by_group(
        scored_spells(spark, data_dir),
        [*RUN_KEY, "months_in_system"],
        "ltu",
        *LTU_RATE_COLUMNS
    )


def metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and metrics when exactly the top k, or top 10%, of spells are flagged."""
    metrics_df = metrics.metrics_at_k(
        _materialize_scored_spells(spark, data_dir), [*_CUTOFFS, Cutoff(10, PERCENT)]
    )
    return metrics_df.withColumnsRenamed(
        {"precision": "precision_at_k", "recall": "recall_at_k"}
    )


def _build_evaluation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = metrics.evaluation_grid(
        _materialize_scored_spells(spark, data_dir), _SUBSETS, _CUTOFFS
    )
    return grid.select(
        *_GRID_KEY, "month_threshold", "subset_size", "subset_ltu_prop", "value"
    )


def evaluation_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every run over all subsets, cutoffs and metrics, and append the rows to ``performances``."""
    grid = materialize(_build_evaluation_grid(spark, data_dir))
    ParquetTables(spark, output_dir or new_work_dir(spark, "evaluation")).append(
        "performances", grid
    )
    return grid


def confusion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored spell as a true or false positive or negative, for a short and a long case list."""
    labelled = metrics.confusion_labels(
        _materialize_scored_spells(spark, data_dir), CASE_LIST_LENGTHS
    )
    return labelled.drop("prob", "months_in_system", "ltu")


def bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's errors by time in the system and by sex to check for bias."""
    scored = _materialize_scored_spells(spark, data_dir, ["sexo"])
    return metrics.errors_by_group(scored, CASE_LIST_LENGTHS, AUDITED_ATTRIBUTES)


def threshold_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Evaluate each run at a fixed probability threshold against a majority-class baseline."""
    metrics_df = metrics.threshold_metrics(scored_spells(spark, data_dir), threshold)
    metric_cols = ("tp", "fp", "fn", "tn", "accuracy", "precision", "baseline_accuracy")
    return metrics_df.select(*RUN_KEY, *metric_cols).withColumnRenamed(
        "precision", "precision_flagged"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC for its scores and for its top-100 flags."""
    return curves.roc_auc(_materialize_scored_spells(spark, data_dir), k=100)


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compare each run's mean predicted risk with the observed long-term unemployment rate in equal-width bins."""
    return calibration.score_calibration(scored_spells(spark, data_dir), bands)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the flagged share of the caseload at every distinct score of each run."""
    return curves.precision_recall_curve(_materialize_scored_spells(spark, data_dir))


def precision_at_k_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision at k for k from 50 to 1000, per run and averaged over each model's runs."""
    return curves.precision_at_k_curve(
        _materialize_scored_spells(spark, data_dir), range(50, 1001, 50)
    )

"""Prepare stored scores for evaluation and build the ranked risk list used by counsellors.

A run is identified by ``model_id`` and ``train_test_id``. Scores may be heavily skewed towards a single run.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, alias_columns
from spellwork.functions.dates import average_months
from spellwork.journeys.labels import LTU_MONTHS, label_as_of
from spellwork.operators.filters import filter_by_values
from spellwork.operators.ordered import Scan, row_number, scan, top_per_key
from spellwork.runtime import materialize

RUN_KEY = ("model_id", "train_test_id")

RISK_LIST_COLUMNS = (
    "sexo",
    "dfreguesia",
    "dhabilitacao_escolar",
    "candidatura_rinsc",
    "ute_idade",
    "ute_estado_civil",
)


def to_model_scores(
    scored: DataFrame, model_id: str, train_test_id: str, *extra_cols: ColumnOrName
) -> DataFrame:
    """Project a model's scored snapshots to the ``model_scores`` schema, followed by any extra columns."""
    run_key_cols = alias_columns({"model_id": model_id, "train_test_id": train_test_id})
    return scored.select(
        "application_id", *run_key_cols, "ref_date", "prob", *extra_cols
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN score and deduplicate the rest."""
    return scores.filter(F.col("prob").isNotNull() & ~F.isnan("prob")).distinct()


def months_in_system() -> Column:
    """Return whole average-length months from spell start to ``ref_date``; negative if the spell starts later."""
    return F.floor(average_months("app_start_date", "ref_date")).cast("int")


def scores_with_outcomes(
    scores: DataFrame,
    spells: DataFrame,
    attributes: Sequence[str] = (),
    follow_up_days: int = 365,
    ltu_months: float = LTU_MONTHS,
) -> DataFrame:
    """Join valid scores to spells, adding ``months_in_system`` and the label ``follow_up_days`` after ``ref_date``.

    ``attributes`` lists additional spell columns to include.
    """
    outcomes = spells.select(
        "application_id", "app_start_date", "exit_date", *attributes
    )
    return (
        filter_valid_scores(scores)
        .join(outcomes, "application_id")
        .select(
            *RUN_KEY,
            "application_id",
            "ref_date",
            "prob",
            months_in_system().alias("months_in_system"),
            label_as_of(F.date_add("ref_date", follow_up_days), ltu_months).alias(
                "ltu"
            ),
            *attributes,
        )
    )


def risk_sort_order() -> list[ColumnOrName]:
    """Return the sort order for ranking: highest risk first, with ties broken by ascending ``application_id``."""
    return [F.desc("prob"), "application_id"]


def scan_by_risk(scored: DataFrame, **scans: Scan) -> DataFrame:
    """Apply ``scans`` over all rows of each run, ordered by ``risk_sort_order``."""
    return scan(scored, RUN_KEY, risk_sort_order(), **scans)


def risk_list(
    scores: DataFrame,
    applications: DataFrame,
    columns: Sequence[str] = RISK_LIST_COLUMNS,
    filters: Mapping[str, Sequence[Any]] | None = None,
    order: Sequence[ColumnOrName] | None = None,
    page: int | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Build each run's risk list for the latest scoring date, with ``list_rank`` and ``page_no``.

    ``columns`` lists the application columns to include, and ``filters`` maps any column to its allowed values.
    Rows are filtered first and then ranked by ``order``, which defaults to descending ``ltu_risk_score``.
    """
    latest_scores = scores.filter(
        F.col("ref_date") == scores.agg(F.max("ref_date")).scalar()
    )
    candidates = filter_valid_scores(latest_scores).withColumnRenamed(
        "prob", "ltu_risk_score"
    )
    candidates = candidates.join(
        applications, F.col("application_id") == F.col("table_index")
    )
    display_cols = ["ute_id", "ltu_risk_score", *columns]
    candidates = filter_by_values(candidates, filters or {}).select(
        *RUN_KEY, "application_id", *display_cols
    )
    order = [*(order or [F.desc("ltu_risk_score")]), "application_id"]
    page_no = F.ceil(F.col("list_rank") / page_size)
    if page is None:
        ranked = scan(materialize(candidates), RUN_KEY, order, list_rank=row_number())
    else:
        ranked = top_per_key(
            candidates, RUN_KEY, order, page * page_size, "list_rank"
        ).filter(page_no == page)
    return ranked.select(
        *RUN_KEY, "application_id", "list_rank", page_no.alias("page_no"), *display_cols
    )

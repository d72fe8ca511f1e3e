"""Standard experiments. Each writes its runs to the result tables and builds its report from those tables.

Pass the ``output_dir`` of an earlier call to resume it and fit only the missing runs.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from spellwork.evaluation.metrics import confusion_labels, errors_by_group
from spellwork.evaluation.scores import RUN_KEY, risk_list, scores_with_outcomes
from spellwork.journeys.register import Register
from spellwork.operators.frames import create_local_dataframe
from spellwork.operators.joins import small_lookup_join
from spellwork.plans.standard import AUDITED_ATTRIBUTES, CASE_LIST_LENGTHS
from spellwork.runtime import materialize, new_work_dir
from spellwork.sources.publishing import overwrite_table

_CONFIG_DIR = Path(__file__).parent

_RUN_SETTINGS_SCHEMA = """
    model_id string, train_test_id string, model_type string, feature_choice string, n_trees int, train_days int,
    train_rows string
"""


def _change_from_baseline(is_baseline: Column, keys: Sequence[str]) -> Column:
    baseline = F.max(F.when(is_baseline, F.col("value"))).over(
        Window.partitionBy(*keys)
    )
    return (F.col("value") - baseline).alias("value_change")

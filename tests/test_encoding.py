"""Test the selection of categorical levels for one-hot encoding."""

import pytest
from pyspark.sql import functions as F

from spellwork.features.encoding import fit_levels


@pytest.mark.parametrize(
    ("shared_only", "expected"), [(True, ["2"]), (False, ["2", "3"])]
)
def test_fits_levels_and_baselines_in_single_scan(spark, shared_only, expected):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(7).selectExpr(
        "id < 4 AS trains", "array('1', '2', '3', NULL, '0', '1', '2')[id] AS parish"
    )
    levels_df = fit_levels(
        df.mapInArrow(count_rows, df.schema), ["parish"], F.col("trains"), shared_only
    )
    assert sorted(levels_df.collect()) == [("parish", level) for level in expected]
    assert rows_read.value == 7

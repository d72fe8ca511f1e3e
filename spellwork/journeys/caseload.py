"""Monthly caseload metrics for the employment centre.

Each spell contributes a +1 delta in the month it enters a metric and a -1 delta in the month it exits. Cumulative
sums of the deltas give the monthly totals, which avoids exploding each spell into one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import explode_rows, null_as_false, alias_columns
from spellwork.functions.dates import SECONDS_PER_MONTH, month_index
from spellwork.journeys.events import DAY
from spellwork.journeys.labels import LTU_MONTHS
from spellwork.operators.counting import sum_where
from spellwork.operators.frames import union_all
from spellwork.vocabulary import CONVOCATION, INTERVENTION, INTERVIEW, NO_SPELL

CONTACT_TYPES = (CONVOCATION, INTERVENTION, INTERVIEW)

_COUNT_COLUMNS = (
    "opened",
    "placed",
    "cancelled",
    "open_spells",
    "open_people",
    "long_term",
    "contacted",
)
_CUMULATIVE_COLUMNS = ("open_spells", "open_people", "long_term")


def monthly_caseload(spells_with_exits: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return intake, exit and caseload counts for each month from the earliest spell start to the latest.

    ``open_spells`` and ``open_people`` are month-end counts. Among the open spells, ``long_term`` counts those that
    started at least twelve months earlier, and ``contacted`` those with a log event in ``contacts`` that month.
    ``spells_with_exits`` is read more than once.
    """
    short_term_end = F.col("app_start_date") + F.make_dt_interval(
        secs=F.lit(LTU_MONTHS * SECONDS_PER_MONTH - 1)
    )
    boundaries = {
        "start": "app_start_date",
        "long_from": short_term_end,
        "end": "exit_date",
    }
    exit_type = (
        F.when(F.col("placement_date") == F.col("exit_date"), "placed")
        .otherwise("cancelled")
        .alias("way_out")
    )
    spells = spells_with_exits.select(
        "application_id",
        "ute_id",
        exit_type,
        *alias_columns({name: month_index(ts) for name, ts in boundaries.items()})
    )
    start, end, long_term_start, month = (
        F.col(name) for name in ("start", "end", "long_from", "month")
    )

    def build_delta(
        metric: str | Column, delta_month: Column, amount: int | Column = 1
    ) -> dict:
        return {"count": metric, "month": delta_month, "by": amount}

    def build_interval_deltas(metric: str, first_month: Column) -> list[dict]:
        is_open = (~null_as_false(end <= first_month)).cast("int")
        return [
            build_delta(metric, first_month, is_open),
            build_delta(metric, end, -is_open),
        ]

    spell_deltas = [
        build_delta("opened", start),
        build_delta(F.col("way_out"), end),
        *build_interval_deltas("open_spells", start),
    ]
    contacted = (
        contacts.filter(F.col("application_id") != NO_SPELL)
        .select("application_id", month_index(DAY).alias("month"))
        .distinct()
        .join(spells, "application_id")
        .filter(~null_as_false(end <= month))
    )
    calendar = spells.agg(F.sequence(F.min(start), F.max(start)).alias("all")).select(
        F.explode("all").alias("month")
    )
    deltas = [
        spells.select(
            explode_rows(
                [*spell_deltas, *build_interval_deltas("long_term", long_term_start)]
            )
        ),
        _open_people_deltas(
            spells.select(
                "ute_id", explode_rows(build_interval_deltas("open_people", start))
            )
        ),
        contacted.select(*alias_columns(build_delta("contacted", month))),
        calendar.select(*alias_columns(build_delta("reported", month))),
    ]
    sums = {
        metric: sum_where("by", F.col("count") == metric)
        for metric in (*_COUNT_COLUMNS, "reported")
    }
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_window = Window.orderBy("month")
    month_start = F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month - 1)
    return (
        union_all(deltas)
        .dropna(subset=["month"])
        .groupBy("month")
        .agg(*alias_columns(sums))
        .withColumns(
            {
                metric: F.sum(metric).over(cumulative_window)
                for metric in _CUMULATIVE_COLUMNS
            }
        )
        .filter(F.col("reported") > 0)
        .select(month_start.alias("month_start"), *_COUNT_COLUMNS)
    )


def _open_people_deltas(spell_deltas: DataFrame) -> DataFrame:
    """Return person-level deltas: +1 when a person's open spell count rises above zero, -1 when it returns to zero."""
    monthly = (
        spell_deltas.dropna(subset=["month"])
        .groupBy("ute_id", "count", "month")
        .agg(F.sum("by").alias("by"))
    )
    open_count = F.sum("by").over(Window.partitionBy("ute_id").orderBy("month"))
    return monthly.select(
        "count",
        "month",
        ((open_count > 0).cast("int") - (open_count > F.col("by")).cast("int")).alias(
            "by"
        ),
    )

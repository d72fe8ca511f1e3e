"""Mix data sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997).

Each source is assigned a target word count and is copied in full as many times as fit. The remainder is a fixed-size
sample: each document has an inclusion probability proportional to its preference and is ranked by its random odds
divided by its inclusion odds, and the lowest ranks are selected. The sample size is measured in words rather than
documents, because a few long documents could otherwise push a source far from its target.

Only document sizes and ranks are shuffled. The resulting plan has one row per source and is joined back to the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, null_as_false, alias_columns
from spellwork.llm.frames import unique_column_name
from spellwork.operators.joins import small_lookup_join
from spellwork.operators.ordered import (
    add_surrogate_key,
    key_total,
    row_number,
    running_sum,
    scan,
    scan_large_keys,
)
from spellwork.runtime import materialize

# Preferences are quantized to this many buckets per doubling, bounding the rows needed to fit a source's probabilities.
_PREFERENCE_STEPS = 16
_PREFERENCE_RANGE = (1e-12, 1e12)


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select(F.col(source_column).alias("source")).distinct())
    numbered = add_surrogate_key(sources, [F.asc_nulls_last("source")], "number")
    return numbered.select(
        "source",
        F.lit(list(pattern))[(F.col("number") - 1) % len(pattern)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``share`` times the total word count is allocated in proportion to the ``weight`` of each ``source``
    in ``weights``. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources by weight. Each source ends up within half a document of its target. ``preference`` defaults to the
    square root of the size, which slightly favours long documents; null or non-positive values are sampled last.

    All rows are preserved, and existing columns with these four names are overwritten. A null source is treated as
    a regular source, sources without a positive weight get no copies, and null texts have size 0. Random values
    depend only on the seed, id and text, so results are deterministic. Duplicate rows tie in rank; if they fall at
    the cutoff, only as many as needed are selected. Empty input produces an empty result.
    """
    key_column, stats_column, plan_column, tie_column = (
        unique_column_name(docs, name) for name in ("source", "draw", "plan", "turn")
    )
    size = F.col(stats_column)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 12) + 0.5
    ) / 2.0**52
    sampling_weight = _quantize_preference(
        F.sqrt(size) if preference is None else preference.cast("double")
    )
    keyed_docs = docs.withColumns(
        {key_column: _source_key(source_column), stats_column: word_count(text_column)}
    )
    keyed_docs = keyed_docs.withColumn(
        stats_column,
        F.struct(
            *alias_columns(
                {
                    "size": size,
                    "liking": sampling_weight,
                    "odds": uniform / (1 - uniform),
                }
            )
        ),
    )

    doc_stats = materialize(
        keyed_docs.select(F.col(key_column).alias("source"), f"{stats_column}.*")
    )
    plans = _with_cutoff_ranks(
        doc_stats,
        _with_inclusion_scales(
            doc_stats, _compute_source_targets(doc_stats, weights, share, max_copies)
        ),
    )
    plans = plans.select(
        F.col("source").alias(key_column),
        F.struct(*plans.drop("source").columns).alias(plan_column),
    )
    stats = F.col(stats_column)
    plan = F.col(plan_column)
    rank = F.when(
        stats["size"] > 0, _pareto_rank(stats["odds"], plan["scale"] * stats["liking"])
    )
    tie_limit = F.when(rank == plan["last_rank"], plan["wanted_ties"])
    planned = small_lookup_join(keyed_docs, plans, [key_column]).withColumn(
        tie_column, F.lit(1).cast("long")
    )
    if not plans.filter(F.isnotnull(plan["wanted_ties"])).isEmpty():
        ties = _with_stable_row_number(
            planned.filter(F.isnotnull(tie_limit)).drop(tie_column),
            key_column,
            F.struct("*").dropFields(plan_column),
            tie_column,
        )
        planned = planned.filter(F.isnull(tie_limit)).union(ties)
    is_sampled = (rank <= plan["last_rank"]) & ~null_as_false(
        F.col(tie_column) > tie_limit
    )
    output_columns = {
        "size": stats["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": (plan["whole_copies"] + null_as_false(is_sampled).cast("int")).cast(
            "int"
        ),
    }
    return planned.withColumns(output_columns).drop(
        key_column, stats_column, plan_column, tie_column
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` specifies with these options."""
    row_column = unique_column_name(docs, "row")
    planned = plan_mix(docs.withColumn(row_column, F.struct("*")), weights, **options)
    return planned.select(F.inline(F.array_repeat(row_column, F.col("copies"))))


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(column).alias("name"))


def _quantize_preference(preference: Column) -> Column:
    lower, upper = map(F.lit, _PREFERENCE_RANGE)
    clamped = F.least(F.greatest(F.nanvl(preference, lower), lower), upper)
    return F.pow(2.0, F.rint(F.log2(clamped) * _PREFERENCE_STEPS) / _PREFERENCE_STEPS)


def _pareto_rank(odds: Column, probability: Column) -> Column:
    """Divide random odds by inclusion odds. Returns 0 if the probability is at least 1, and null if it is 0 or null."""
    return F.try_divide(odds * F.greatest(1 - probability, F.lit(0.0)), probability)


def _solve_water_filling(
    capacities: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """For each key, solve for the ``level`` at which the sum of min(room, level * weight) equals ``budget``.

    ``room`` is a row's capacity. Each row gives a candidate level by assuming that exactly the rows with less
    capacity per unit weight are saturated. Wrong assumptions underestimate the level, so the maximum is the solution.
    """
    order = [F.desc(F.col("room") / F.col("weight")), tie_breaker]
    sums = {
        "open_weight": running_sum("weight"),
        "open_room": running_sum("room"),
        "all_room": key_total("room"),
    }
    candidate_level = (
        F.col("budget") - (F.col("all_room") - F.col("open_room"))
    ) / F.col("open_weight")
    return (
        scan(capacities, keys, order, **sums)
        .groupBy(*keys)
        .agg(F.max(candidate_level).alias("level"))
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full copies and a word ``budget`` to sample."""
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        doc_stats.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        sources.withColumns(
            {"weight": weight, "room": F.col("source_size") * max_copies}
        )
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = _solve_water_filling(
        sources.filter("weight > 0").withColumn("budget", F.lit(budget)), [], "source"
    ).first()[0]
    target = F.least("room", F.col("weight") * (level or 0.0))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    target_columns = {
        "target": target,
        "whole_copies": whole_copies,
        "budget": target - whole_copies * F.col("source_size"),
    }
    return sources.select("source", "source_size", *alias_columns(target_columns))


def _with_inclusion_scales(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``scale`` from preference to inclusion probability at which a source's expected sample equals its budget."""
    buckets = (
        doc_stats.filter("size > 0")
        .groupBy("source", "liking")
        .agg(F.sum("size").alias("room"))
    )
    buckets = buckets.join(
        targets.filter("budget > 0").select("source", "budget"), "source"
    )
    buckets = materialize(buckets.withColumn("weight", F.col("room") * F.col("liking")))
    scales = _solve_water_filling(buckets, ["source"], "liking").withColumnRenamed(
        "level", "scale"
    )
    return materialize(targets.join(scales, "source", "left"))


def _with_cutoff_ranks(doc_stats: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the cutoff rank at which each source's cumulative word count is closest to its budget.

    If only some of the rows tied at the cutoff are needed, ``wanted_ties`` holds the number to keep.
    """
    rank = _pareto_rank(F.col("odds"), F.col("scale") * F.col("liking")).alias("rank")
    ranked = small_lookup_join(
        doc_stats.filter("size > 0"), plans.filter("scale > 0"), ["source"]
    )
    rank_groups = ranked.groupBy("source", "budget", rank).agg(
        F.sum("size").alias("size"), F.count("*").alias("ties")
    )
    running_totals = scan_large_keys(
        materialize(rank_groups), ["source"], ["rank"], so_far=running_sum("size")
    )
    quotas = running_totals.withColumn(
        "wanted", F.expr("floor((budget - so_far + size) / size * ties + 0.5)")
    )
    cutoffs = (
        quotas.filter("wanted > 0")
        .groupBy("source")
        .agg(
            F.max("rank").alias("last_rank"),
            F.expr("max_by(if(wanted < ties, wanted, NULL), rank) AS wanted_ties"),
        )
    )
    return materialize(plans.join(cutoffs, "source", "left"))


def _with_stable_row_number(
    df: DataFrame, key_column: str, content: Column, output_column: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by content hash. Unique ids, materialized for retry safety, break ties."""
    sort_keys = {
        "content": F.xxhash64(content.cast("string")),
        "serial": F.monotonically_increasing_id(),
    }
    packed = materialize(
        df.select(
            F.col(key_column).alias("key"),
            F.struct("*").alias("row"),
            *alias_columns(sort_keys),
        )
    )
    return scan_large_keys(packed, ["key"], list(sort_keys), turn=row_number()).select(
        "row.*", F.col("turn").alias(output_column)
    )

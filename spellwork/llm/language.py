"""Language identification by minimum cross-entropy under character n-gram models, with calibrated rejection.

A 10% holdout set is first scored by models trained on the other 90%. This calibrates the accuracy at a given margin
over the second-best language, and the cross-entropy threshold for outliers. The final models are trained on all texts.
"""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal, null_as_false, alias_columns
from spellwork.llm.character_models import (
    ALPHABET_SIZE,
    CharacterModels,
    count_ngrams,
    fit_character_models,
)
from spellwork.llm.frames import (
    unique_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)
from spellwork.operators.frames import create_local_dataframe
from spellwork.runtime import materialize

UNDETERMINED = "und"

_HOLDOUT_MODULUS = 10
# Beyond this many characters, additional text barely improves the cross-entropy estimate.
_STABLE_ENTROPY_LENGTH = 500


@dataclass(frozen=True)
class Calibration:
    """The margin-to-accuracy curve, each language's mean cross-entropy, and the maximum allowed excess over it."""

    leads: tuple[float, ...] = (0.0,)
    accuracies: tuple[float, ...] = (0.5,)
    usual_entropies: dict[str, float] = field(default_factory=dict)
    greatest_excess: float = math.inf

    def accuracy_at(self, margin: Column) -> Column:
        """Linearly interpolate the accuracy at ``margin``, clamping to the endpoints outside the calibrated range."""
        segments = np.column_stack(
            [self.leads[:-1], np.diff(self.leads), np.diff(self.accuracies)]
        ).tolist()

        def add_segment(accuracy: Column, segment: Column) -> Column:
            start, width, delta = (segment[i] for i in range(3))
            return accuracy + delta * F.least(
                F.greatest((margin - start) / width, F.lit(0.0)), F.lit(1.0)
            )

        interpolated = F.aggregate(
            typed_literal(segments, "array<array<double>>"),
            F.lit(float(self.accuracies[0])),
            add_segment,
        )
        return F.least(interpolated, F.lit(1.0))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model per language and calibrated predictions."""

    models: CharacterModels
    calibration: Calibration = field(default_factory=Calibration)

    def identify(
        self, docs: DataFrame, text_column: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Add ``language``, its ``cross_entropy`` in bits per character, ``score`` and ``rejected``.

        The score is the estimated probability that the prediction is correct. A text is rejected if it scores below
        ``min_score`` or its cross-entropy is too high for a known language; ``language`` still holds the best match.
        Ties are broken by language name. Null texts and texts without letters are labelled ``und``, scored 0 and
        rejected, as are all texts if no language was trained. All rows are preserved, and existing columns with these
        four names are overwritten. No shuffle is needed as long as each task holds the full models in memory.
        """
        text = sanitize_text(text_column)
        prediction_column = unique_column_name(docs, "verdict")
        is_scorable = text.rlike(r"\p{L}") & F.lit(bool(self.models.held))
        prediction = F.col(prediction_column)
        excess = _excess_entropy(prediction, self.calibration.usual_entropies)
        output_columns = {
            "language": F.coalesce(prediction["language"], F.lit(UNDETERMINED)),
            "cross_entropy": prediction["entropy"],
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "rejected": ~null_as_false(prediction["score"] >= min_score)
            | null_as_false(excess > self.calibration.greatest_excess),
        }
        scored = self.judge(
            limit_arrow_batch_size(docs), text, prediction_column
        ).withColumn(prediction_column, F.when(is_scorable, prediction))
        return scored.withColumns(output_columns).drop(prediction_column)

    def judge(self, docs: DataFrame, text: Column, output_column: str) -> DataFrame:
        """Add a struct of the predicted language, entropy, margin (``lead``), score and length of non-null ``text``."""
        entropies = F.col(output_column)["entropies"]
        length = F.col(output_column)["length"]
        min_entropy = F.array_min(entropies)
        second_best_entropy = F.get(
            F.sort_array(F.array_append(entropies, math.log2(ALPHABET_SIZE))), 1
        )
        margin = F.log1p((second_best_entropy - min_entropy) * F.sqrt(length))
        languages = typed_literal(list(self.models.held), "array<string>")
        prediction = {
            "language": F.get(
                languages, F.array_position(entropies, min_entropy).cast("int") - 1
            ),
            "entropy": min_entropy,
            "lead": margin,
            "score": self.calibration.accuracy_at(margin),
            "length": length,
        }
        return self.models.measure(docs, text, output_column).withColumn(
            output_column, F.struct(*alias_columns(prediction))
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    false_rejection_rate: float = 0.01,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train on the full text of all labelled documents. Null and empty texts are ignored; duplicates count each time.

    ``max_grams`` limits the n-grams each task holds in memory; the rest are looked up by join, with the same result.
    ``false_rejection_rate`` is the fraction of texts in known languages that may be rejected for high cross-entropy.
    If the holdout set is empty, scores are 0.5 and no text is rejected for its cross-entropy.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    texts = (
        limit_arrow_batch_size(docs)
        .select(
            F.col(language_column).cast("string").alias("language"),
            sanitize_text(text_column).alias("text"),
        )
        .filter(F.isnotnull("language"))
        .withColumn("held_back", F.xxhash64("text") % _HOLDOUT_MODULUS == 0)
    )
    counts = materialize(count_ngrams(texts, ["language", "held_back"], order))
    uncalibrated = LanguageIdentifier(
        fit_character_models(counts.filter("NOT held_back"), order, max_grams)
    )
    predictions = uncalibrated.judge(
        texts.filter("held_back"), F.col("text"), "verdict"
    ).select("language", "verdict")
    calibration = _calibrate(
        materialize(predictions).filter("verdict.length > 0"), false_rejection_rate
    )
    return LanguageIdentifier(
        fit_character_models(counts, order, max_grams), calibration
    )


def _excess_entropy(prediction: Column, mean_entropies: dict[str, float]) -> Column:
    """Return the entropy above the predicted language's mean, normalized for the higher variance of short texts."""
    mean_entropy = F.try_element_at(
        typed_literal(mean_entropies, "map<string, double>"), prediction["language"]
    )
    return (prediction["entropy"] - mean_entropy) / F.sqrt(
        1 / (prediction["length"] + 1) + 1 / _STABLE_ENTROPY_LENGTH
    )


def _calibrate(predictions: DataFrame, false_rejection_rate: float) -> Calibration:
    is_correct = F.col("language") == F.col("verdict.language")
    correct = predictions.filter(is_correct)
    mean_entropies = {
        language: round(mean, 6)
        for language, mean in correct.groupBy("language")
        .avg("verdict.entropy")
        .collect()
    }
    if not mean_entropies:
        return Calibration()
    # Rounding leaves at most a few thousand distinct values, so an exact quantile is cheap to compute.
    excess_histogram = sorted(
        correct.groupBy(F.ceil(_excess_entropy(F.col("verdict"), mean_entropies) * 10))
        .count()
        .collect()
    )
    values, counts = np.array(excess_histogram).T
    # Conformal correction: the text being scored counts as an extra sample at infinity, so small samples set no limit.
    max_excess = np.quantile(
        [*values / 10, math.inf],
        1 - false_rejection_rate,
        weights=[*counts, 1],
        method="inverted_cdf",
    )

    margin_bins = predictions.groupBy(F.round("verdict.lead", 1).alias("features")).agg(
        F.avg(is_correct.cast("double")).alias("label"), F.count("*").alias("texts")
    )
    zero_margin_prior = create_local_dataframe(
        predictions.sparkSession,
        [(0.0, 0.5, 1)],
        "features double, label double, texts long",
    )
    curve = IsotonicRegression(weightCol="texts").fit(
        margin_bins.union(zero_margin_prior)
    )
    return Calibration(
        tuple(curve.boundaries),
        tuple(curve.predictions),
        mean_entropies,
        float(max_excess),
    )

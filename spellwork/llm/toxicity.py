"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Features use the built-in word lists and a lexicon learned from the labels. Featurizing a text with a lexicon learned
from that same text would leak its label and make the trees over-rely on the lexicon, so training features are
computed out of fold. One fold is held out from tree training and used for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.llm.arrays import to_list_array, lengths_to_segment_ids
from spellwork.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)
from spellwork.llm.toxicity_features import (
    STEM_LENGTHS,
    Lexicon,
    Tokens,
    extract_toxicity_features,
)
from spellwork.runtime import materialize

_NUM_FOLDS = 4
_CALIBRATION_FOLD = 0
_ROWS_PER_PARTITION = 50_000
# A term enters the lexicon if the Wilson lower bound of its toxic rate closes this fraction of the gap from base rate to 1.
_MIN_LIFT = 0.3
_Z_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If trained on fewer than two classes, it has no trees and scores every text as ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_column: str = "text", into: str = "toxicity"
    ) -> DataFrame:
        """Add a document-level toxicity probability column, without a shuffle.

        Null text is scored as an empty string. All rows are preserved, identical texts get identical scores, and an
        existing column named ``into`` is replaced.
        """
        if self.trees is None:
            return docs.withColumn(into, F.lit(self.base_rate))
        lexicon = self.lexicon
        features_col, raw_col, prob_col, score_col = (
            unique_column_name(docs, name)
            for name in ("features", "raw", "margin", "score")
        )
        features_udf = F.arrow_udf(
            lambda texts: _build_feature_arrays(texts, lexicon), "array<double>"
        )
        features_df = limit_arrow_batch_size(docs).withColumn(
            features_col, array_to_vector(features_udf(sanitize_text(text_column)))
        )
        trees = (
            self.trees.copy()
            .setFeaturesCol(features_col)
            .setRawPredictionCol(raw_col)
            .setProbabilityCol(prob_col)
        )
        calibration = (
            self.calibration.copy().setFeaturesCol(prob_col).setPredictionCol(score_col)
        )
        scored_df = calibration.transform(
            trees.setPredictionCol("").transform(features_df)
        )
        return scored_df.withColumn(into, F.col(score_col)).drop(
            features_col, raw_col, prob_col, score_col
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 50_000,
    trees: int = 25,
    depth: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on documents whose id is labelled 0 or 1. Features are derived from the text only.

    Training uses at most ``max_training_rows`` labelled ids, sampled by hash, and the lexicon has at most
    ``max_terms`` entries. Null ids and other label values are skipped. Duplicate ids count once, as toxic if any
    of their labels is 1. With no usable labels, the model scores every text as 0.
    """
    join_key = F.col(id_column).alias("id")
    valid_labels_df = labels.select(
        join_key, F.col(label_column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    ordered_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
    )
    texts_df = limit_arrow_batch_size(docs).select(
        join_key, sanitize_text(text_column).alias("text")
    )
    labelled_df = texts_df.join(
        broadcast_if_small(materialize(ordered_labels_df.limit(max_training_rows))),
        "id",
    )
    # Assign folds by text hash so that duplicate texts land in the same fold.
    sample_df = materialize(
        labelled_df.groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select(
            "label", "text", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
        )
    )
    counts = {
        (fold, label): count
        for fold, label, count in sample_df.groupBy("fold", "label").count().collect()
    }
    n_rows = sum(counts.values())
    base_rate = sum(count * label for (_, label), count in counts.items()) / max(
        n_rows, 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(
        sample_df, base_rate + _MIN_LIFT * (1 - base_rate), max_terms
    )
    features_df = _compute_out_of_fold_features(
        sample_df, out_of_fold_lexicons
    ).repartition(math.ceil(n_rows / _ROWS_PER_PARTITION))
    features_df = features_df.sortWithinPartitions("features", "label").withColumn(
        "features", array_to_vector("features")
    )
    train_df = holdout_df = features_df = materialize(features_df)
    if len({(fold == _CALIBRATION_FOLD, label) for fold, label in counts}) == 4:
        is_holdout = F.col("fold") == _CALIBRATION_FOLD
        train_df = features_df.filter(~is_holdout)
        holdout_df = features_df.filter(is_holdout)
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.2, maxBins=128, seed=0
    )
    gbt_model = gbt.setMinInstancesPerNode(math.ceil(math.sqrt(n_rows) / 8)).fit(
        train_df
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    return ToxicityModel(
        base_rate, lexicon, gbt_model, isotonic.fit(gbt_model.transform(holdout_df))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        model.score(docs, text_column, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _build_feature_arrays(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    matrix = np.column_stack(list(extract_toxicity_features(texts, lexicon).values()))
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def _compute_out_of_fold_features(
    sample_df: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                yield fold_batch.drop_columns("text").append_column(
                    "features",
                    _build_feature_arrays(fold_batch["text"], lexicons[fold]),
                )

    return sample_df.mapInArrow(
        featurize, "label double, fold long, features array<double>"
    )


def _learn_lexicons(
    sample_df: DataFrame, min_strength: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
    ]

    def count_texts_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            column_indices = (
                batch["label"].to_numpy().astype(np.int64) * _NUM_FOLDS
                + batch["fold"].to_numpy()
            )
            for stem_length in STEM_LENGTHS if len(tokens.codes) else ():
                terms = tokens.terms(stem_length).dictionary_encode()
                n_terms = len(terms.dictionary)
                doc_term_keys = np.sort(
                    lengths_to_segment_ids(tokens.counts) * n_terms
                    + terms.indices.to_numpy()[tokens.codes]
                )
                doc_indices, term_indices = np.divmod(
                    doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], n_terms
                )
                counts = np.bincount(
                    column_indices[doc_indices] * n_terms + term_indices,
                    minlength=len(count_columns) * n_terms,
                )
                counts_by_column = dict(
                    zip(count_columns, counts.reshape(-1, n_terms), strict=True)
                )
                yield pa.record_batch(
                    {"term": terms.dictionary.cast(pa.string()), **counts_by_column}
                )

    def compute_strength(excluded_fold: int | None) -> Column:
        n_clean, n_toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(_NUM_FOLDS)
                if fold != excluded_fold
            ).cast("double")
            for label in ("clean", "toxic")
        )
        z_squared = _Z_SCORE**2
        margin = _Z_SCORE * F.sqrt(
            n_toxic * n_clean / F.greatest(n_toxic + n_clean, F.lit(1)) + z_squared / 4
        )
        wilson_bound = (n_toxic + z_squared / 2 - margin) / (
            n_toxic + n_clean + z_squared
        )
        return F.when(wilson_bound >= min_strength, wilson_bound).otherwise(0.0)

    terms = (
        sample_df.mapInArrow(
            count_texts_per_term,
            ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
        )
        .groupBy("term")
        .agg(
            F.array(*map(compute_strength, [*range(_NUM_FOLDS), None])).alias(
                "strengths"
            )
        )
        .filter(F.array_max("strengths") > 0)
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return [
        Lexicon(terms["term"].combine_chunks(), column.copy()) for column in strengths.T
    ]

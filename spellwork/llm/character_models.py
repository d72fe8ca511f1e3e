"""Interpolated Kneser-Ney character n-gram models, fitted with Spark and stored as sorted arrays of hashes.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).

N-grams are never pruned, so the models grow with the corpus. N-grams with the most frequent contexts are kept in
memory in each task, and the rest stay in a DataFrame. Only a text's rare-context n-grams are shuffled for lookup
in that DataFrame.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spellwork.functions.columns import typed_literal
from spellwork.llm.arrays import (
    to_list_array,
    code_points,
    first_occurrence_mask,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_reduce,
    rolling_hashes,
)
from spellwork.llm.frames import unique_column_name
from spellwork.operators.frames import union_all
from spellwork.operators.joins import lookup_join
from spellwork.runtime import materialize

# All models back off to the same uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
DISCOUNT = 0.75

_SPACE = ord(" ")


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded character n-grams for a batch: distinct n-grams as code point columns, plus per-text codes.

    Letters are lowercased and each run of non-letters is collapsed to one space. Texts are concatenated with space
    padding between them; ``is_real`` is false for n-grams that end in the padding.
    """

    distinct: np.ndarray
    is_real: np.ndarray
    codes: np.ndarray
    spans: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        chars, lengths = code_points(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalization_table = np.zeros(chars.max() + 1, np.uint32)
        normalization_table[chars] = 1
        distinct_chars = np.flatnonzero(normalization_table)
        normalization_table[distinct_chars] = [
            _normalize_char(chr(code_point)) for code_point in distinct_chars
        ]
        chars = normalization_table[chars]
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        lengths = segment_reduce(np.add, keep_mask, lengths, np.int32)
        chars = np.insert(
            chars[keep_mask], np.repeat(lengths_to_offsets(lengths), order - 1), _SPACE
        )
        codes = (
            pa.array(rolling_hashes(chars, order))
            .dictionary_encode()
            .indices.to_numpy()
        )
        distinct = chars[
            np.flatnonzero(first_occurrence_mask(codes)) + np.arange(order)[:, None]
        ]
        return cls(
            distinct,
            (distinct[-2:] != _SPACE).any(axis=0),
            codes,
            lengths + order - 1,
            lengths,
        )

    def spelled(self, codes: np.ndarray) -> pa.Array:
        """Decode the given dictionary codes into n-gram strings."""
        chars = np.ascontiguousarray(self.distinct.T[codes])
        return pa.array(chars.view(f"<U{len(self.distinct)}").ravel(), pa.string())


@dataclass(frozen=True)
class CharacterModel:
    """A single-language model: discounted n-gram probabilities (``shares``) and backoff weights (``leftovers``)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def from_shares(
        cls, ngrams: pa.Array, discounted_probs: np.ndarray
    ) -> "CharacterModel":
        chars, lengths = code_points(ngrams)
        hashes, contexts = np.zeros((2, len(ngrams)), np.uint64)
        for length in np.unique(lengths):
            ngram_matrix = chars[
                lengths_to_offsets(lengths)[:-1][lengths == length]
                + np.arange(length)[:, None]
            ]
            hashes[lengths == length], contexts[lengths == length] = _hashes(
                ngram_matrix
            ), _hashes(ngram_matrix[:-1])
        sort_order = np.argsort(hashes)
        contexts, context_ids = np.unique(contexts[sort_order], return_inverse=True)
        return cls(
            hashes[sort_order],
            discounted_probs[sort_order],
            contexts,
            1 - np.bincount(context_ids, discounted_probs[sort_order]),
        )

    def probabilities(self, ngram_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of the last character given the preceding ones, for each column of code points."""
        result = np.full(ngram_matrix.shape[1], 1 / ALPHABET_SIZE)
        for length in range(1, len(ngram_matrix) + 1):
            result *= lookup_sorted(
                self.contexts, self.leftovers, _hashes(ngram_matrix[-length:-1]), 1.0
            )
            result += lookup_sorted(
                self.grams, self.shares, _hashes(ngram_matrix[-length:]), 0.0
            )
        return result

    def cross_entropies(self, ngrams: Grams) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, or 0 for a text without letters."""
        bits = (
            -np.log2(self.probabilities(ngrams.distinct).clip(1e-300)) * ngrams.is_real
        )
        return segment_reduce(np.add, bits[ngrams.codes], ngrams.spans) / np.maximum(
            ngrams.lengths, 1
        )


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models by language (``held``), plus a DataFrame of any remaining rare-context n-grams (``rare``)."""

    order: int
    held: dict[str, CharacterModel]
    rare: DataFrame | None = None

    def measure(self, docs: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a struct with the text's ``length`` and its ``entropies`` in ``held`` order. Text must be non-null."""
        order = self.order
        models = list(self.held.values())

        def score_batch(texts: pa.Array) -> pa.Array:
            ngrams = Grams.of(texts, order)
            entropies = np.array(
                [model.cross_entropies(ngrams) for model in models]
            ).T.ravel()
            entropy_lists = to_list_array(entropies, np.full(len(texts), len(models)))
            return pa.StructArray.from_arrays(
                [ngrams.lengths, entropy_lists], ["length", "entropies"]
            )

        scored = docs.withColumn(
            output_col,
            F.arrow_udf(score_batch, "length int, entropies array<double>")(text),
        )
        if self.rare is None:
            return scored

        join_key = unique_column_name(scored, "digest")
        corrections_col = unique_column_name(scored, "changes")
        scores = F.col(output_col)
        digest = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
        corrections = self._changes_by_text(
            docs.select(digest.alias("digest"), text.alias("text"))
        ).toDF(join_key, corrections_col)

        def apply_correction(entropy: Column, language: Column) -> Column:
            return F.coalesce(
                entropy
                + F.try_divide(
                    F.try_element_at(corrections_col, language), scores["length"]
                ),
                entropy,
            )

        entropies = F.zip_with(
            scores["entropies"],
            typed_literal(list(self.held), "array<string>"),
            apply_correction,
        )
        joined = lookup_join(
            scored.withColumn(join_key, digest),
            materialize(corrections),
            [join_key],
            "left",
        )
        return joined.withColumn(
            output_col, scores.withField("entropies", entropies)
        ).drop(join_key, corrections_col)

    def _changes_by_text(self, texts: DataFrame) -> DataFrame:
        """For each ``digest``, return a map from language to the text's rare-context correction in bits."""
        order = self.order
        frequent_contexts = np.unique(
            np.concatenate([model.contexts for model in self.held.values()])
        )

        def extract_rare_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ngrams = Grams.of(batch["text"], order)
                is_rare = lookup_sorted(
                    frequent_contexts,
                    np.zeros(len(frequent_contexts), bool),
                    _hashes(ngrams.distinct[:-1]),
                    True,
                )
                indices = np.flatnonzero((is_rare & ngrams.is_real)[ngrams.codes])
                pair_keys, counts = np.unique(
                    lengths_to_segment_ids(ngrams.spans)[indices] * len(is_rare)
                    + ngrams.codes[indices],
                    return_counts=True,
                )
                text_indices, codes = np.divmod(pair_keys, len(is_rare))
                table = pa.table(
                    {
                        "digest": batch["digest"].take(text_indices),
                        "gram": ngrams.spelled(codes),
                        "uses": counts,
                    }
                )
                yield from table.to_batches()

        rare_ngrams = materialize(
            texts.mapInArrow(
                extract_rare_ngrams, "digest binary, gram string, uses long"
            ).distinct()
        )
        ngram_corrections = materialize(
            self._changes_by_gram(rare_ngrams.select("gram").distinct())
        )
        return (
            lookup_join(rare_ngrams, ngram_corrections, ["gram"])
            .select("digest", "uses", F.inline("changes"))
            .groupBy("digest", "language")
            .agg(F.sum(F.col("uses") * F.col("bits")).cast("double").alias("bits"))
            .groupBy("digest")
            .agg(F.map_from_entries(F.collect_list(F.struct("language", "bits"))))
        )

    def _changes_by_gram(self, ngrams: DataFrame) -> DataFrame:
        """For each ``gram``, return the correction in bits for every language that has one of its rare contexts.

        A context is never more frequent than its suffixes, so interpolation can resume from the in-memory result.
        """
        order, models = self.order, self.held

        def compute_base_probabilities(
            ngram_strings: pa.Array, languages: pa.Array
        ) -> pa.Array:
            ngram_matrix = code_points(ngram_strings)[0].reshape(-1, order).T
            result = np.zeros(len(ngram_strings))
            for language in languages.unique():
                mask = pc.equal(languages, language).to_numpy(zero_copy_only=False)
                result[mask] = models[language.as_py()].probabilities(
                    ngram_matrix[:, mask]
                )
            return pa.array(result)

        backoff_weights = self.rare.groupBy("context").agg(
            F.collect_set(F.struct("language", "leftover")).alias("seen_by")
        )
        discounted_probs = self.rare.select(
            "language", F.col("gram").alias("ending"), "share"
        )
        suffixes = F.array(
            *[F.right("gram", F.lit(length)) for length in range(1, order + 1)]
        )
        ngram_suffixes = ngrams.withColumn("ending", F.explode(suffixes)).withColumn(
            "context", _context("ending")
        )
        step = F.struct(
            F.length("ending"),
            "leftover",
            F.coalesce("share", F.lit(0.0)).alias("share"),
        )
        backoff_chains = (
            lookup_join(ngram_suffixes, backoff_weights, ["context"])
            .select("gram", "ending", F.inline("seen_by"))
            .join(discounted_probs, ["language", "ending"], "left")
            .groupBy("gram", "language")
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .withColumn(
                "so_far",
                F.arrow_udf(compute_base_probabilities, "double")("gram", "language"),
            )
        )
        probability = F.aggregate(
            "steps", "so_far", lambda acc, step: acc * step["leftover"] + step["share"]
        )
        # Decimal sums are order-independent, so ties between languages are deterministic across runs.
        bits = (
            F.log2(F.col("so_far") / probability).cast("decimal(16, 12)").alias("bits")
        )
        return backoff_chains.groupBy("gram").agg(
            F.collect_list(F.struct("language", bits)).alias("changes")
        )


def count_ngrams(texts: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in the ``text`` column, grouped by ``keys``, which must be non-null."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in (
                batch.select(keys).to_pandas().groupby(list(keys)).indices.values()
            ):
                ngrams = Grams.of(batch["text"].take(row_indices), order)
                ngram_strings = ngrams.spelled(np.flatnonzero(ngrams.is_real))
                group_keys = batch.select(keys).take(
                    np.full(len(ngram_strings), row_indices[0])
                )
                counts = np.bincount(ngrams.codes)[ngrams.is_real]
                yield group_keys.append_column("gram", ngram_strings).append_column(
                    "count", counts
                )

    schema = (
        StructType([*texts.select(*keys).schema])
        .add("gram", "string")
        .add("count", "long")
    )
    return (
        texts.mapInArrow(count_batches, schema)
        .groupBy(*keys, "gram")
        .agg(F.sum("count").alias("count"))
    )


def fit_character_models(
    counts: DataFrame, order: int, max_in_memory_ngrams: int
) -> CharacterModels:
    """Fit one model per ``language`` from its highest-order n-gram counts.

    Lower orders use continuation counts (the number of distinct preceding characters). Each task holds at most
    ``max_in_memory_ngrams`` n-grams across all languages; this limit does not affect the probabilities.
    """
    counts_by_order = [
        counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count"), F.sum("count").alias("uses")
        )
    ]
    for _ in range(order - 1):
        lower_order = counts_by_order[-1].groupBy(
            "language", F.substring("gram", 2, order).alias("gram")
        )
        counts_by_order.append(
            lower_order.agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
        )
    # Window partitions are bounded: a context has at most one row per character in each language.
    context_window = Window.partitionBy("context")
    language_window = Window.partitionBy("context", "language")
    context_total = F.sum("count").over(language_window)
    ngrams = materialize(
        union_all(counts_by_order)
        .withColumn("context", _context("gram"))
        .withColumn("tier", F.floor(F.log2(F.sum("uses").over(context_window))))
        .withColumn("share", (F.col("count") - DISCOUNT) / context_total)
        .withColumn(
            "leftover", DISCOUNT * F.count("*").over(language_window) / context_total
        )
        .drop("count", "uses")
    )
    tiers = ngrams.groupBy("tier").agg(
        F.count("*").alias("size"), F.collect_set("language").alias("languages")
    )
    tiers = sorted(tiers.collect(), reverse=True)
    cumulative_sizes = accumulate(tier.size for tier in tiers)
    rare_tiers = [
        tier.tier
        for tier, size in zip(tiers, cumulative_sizes, strict=True)
        if size > max_in_memory_ngrams
    ]
    is_rare = F.col("tier").isin(rare_tiers)

    frequent_ngrams = (
        ngrams.filter(~is_rare).select("language", "gram", "share").toArrow()
    )
    models = {}
    for language in sorted({language for tier in tiers for language in tier.languages}):
        language_ngrams = frequent_ngrams.filter(pc.field("language") == language)
        models[language] = CharacterModel.from_shares(
            language_ngrams["gram"].combine_chunks(),
            language_ngrams["share"].to_numpy(),
        )
    return CharacterModels(
        order, models, ngrams.filter(is_rare) if rare_tiers else None
    )


def _context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hashes(ngram_matrix: np.ndarray) -> np.ndarray:
    return rolling_hashes(ngram_matrix, len(ngram_matrix))[0]

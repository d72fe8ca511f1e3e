"""Queries that run the corpus operators with default settings on ``documents``, ``labels`` and ``embeddings``.

Each query takes a Spark session and the directory containing these tables. Large outputs are returned as SHA-256
digests so that runs can be compared cheaply; the underlying operators return the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.llm import standard
from spellwork.llm.exact_search import top_inner_products
from spellwork.llm.forest_search import nearest_by_cosine
from spellwork.llm.language import fit_language_identifier
from spellwork.llm.licenses import scan_licenses
from spellwork.llm.mixing import plan_mix
from spellwork.llm.near_duplicates import near_duplicate_classes
from spellwork.llm.personal_data import find_personal_data
from spellwork.llm.substrings import remove_repeated_passages
from spellwork.llm.tokenizer import encode_and_decode
from spellwork.sources.tables import read_table

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
REPEAT_WINDOW = 20
# License phrases and kinds of PII that are reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
BASE_KINDS = ("email", "ip", "card", "phone")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    return nearest_by_cosine(
        *_read_queries_and_embeddings(spark, data_dir), NUM_NEIGHBOURS
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for every 50th embedding, with embeddings quantised to 1/256."""
    return top_inner_products(
        *_read_queries_and_embeddings(spark, data_dir), NUM_NEIGHBOURS, scale=256.0
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. Base phrases are always reported, even within a longer signature match."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(*BASE_PHRASES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class id (the lowest id in the class) and whether to keep the document."""
    classes = near_duplicate_classes(_read_documents(spark, data_dir))
    return classes.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("keep")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the 20% holdout set's labels."""
    docs = _read_documents(spark, data_dir)
    scored = standard.toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs, into="score"
    )
    predicted = (F.col("score") >= standard.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        standard.is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), standard.load_piece_model(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language using models trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    is_holdout = standard.is_language_holdout()
    predictions = fit_language_identifier(docs.filter(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, upsampling each source at most 3x."""
    docs = _read_documents(spark, data_dir)
    mix_plan = plan_mix(
        docs, standard.source_weights(docs), max_copies=standard.MAX_COPIES
    )
    n_sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word sequences; return each document's removed word count and remaining text digest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_queries_and_embeddings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings

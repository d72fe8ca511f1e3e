"""Convert raw documents to token ids: filter toxic text, remove near duplicates, mask PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages but the last preserve the input columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.llm import standard
from spellwork.llm.frames import unique_column_name, sanitize_text
from spellwork.llm.mixing import mix_sources
from spellwork.llm.near_duplicates import drop_near_duplicates
from spellwork.llm.personal_data import mask_personal_data
from spellwork.llm.tokenizer import encode_and_decode
from spellwork.llm.toxicity import drop_toxic
from spellwork.runtime import new_work_dir, start_session
from spellwork.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on ``labels``. Null text counts as empty; without labels, keep all rows."""
    return drop_toxic(
        docs,
        standard.toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        standard.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Null and empty texts form one group; null ids are kept."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    original_text_col = unique_column_name(docs, "text")
    masked = mask_personal_data(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, reaches its target weight."""
    return mix_sources(
        docs, standard.source_weights(docs), max_copies=standard.MAX_COPIES
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Null text produces no token ids. Existing columns with these three names are overwritten.
    """
    decoded_col = unique_column_name(docs, "decoded")
    tokenized = encode_and_decode(
        docs, standard.load_piece_model(), decoded=decoded_col
    )
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.col(decoded_col) == sanitize_text("text"),
    }
    return tokenized.withColumns(checks).drop("text", decoded_col)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage is written as Parquet to ``<output_dir>/<stage>``, which must not exist yet, and read back, so a lost
    executor only forces part of one stage to be recomputed. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    run(start_session(), *sys.argv[1:])

"""Default settings shared by the built-in corpus queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.llm.mixing import assign_cyclic_weights
from spellwork.llm.piece_model import PieceModel
from spellwork.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.5
WEIGHT_PATTERN = (1.0, 2.0, 3.0)
MAX_COPIES = 3
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the 20% holdout set whose labels are excluded from toxicity training."""
    return _fold_id(5) == 0


def is_language_holdout() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language identifier training."""
    return _fold_id(4) == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, sorted by name."""
    return assign_cyclic_weights(docs, WEIGHT_PATTERN)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds

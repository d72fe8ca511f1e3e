"""A persistable bundle of a fitted model and everything it needs to score new spells."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spellwork.evaluation.scores import to_model_scores
from spellwork.features.encoding import Encoder
from spellwork.features.inputs import DEFAULT_SETTINGS, FeatureInputs, FeatureSettings
from spellwork.features.matrix import FeatureMatrix, feature_matrix
from spellwork.features.sets import FULL_SETS
from spellwork.features.static import static_features
from spellwork.functions.dates import SECONDS_PER_DAY, SECONDS_PER_MONTH
from spellwork.journeys.register import Register
from spellwork.journeys.splits import TEST, ActionDateSplit, LabelledSplit
from spellwork.models.base import RiskModel
from spellwork.models.catalog import MODEL_TYPES, ModelSpec
from spellwork.runtime import settings_digest
from spellwork.sources import filesystem
from spellwork.sources.publishing import VersionedFolder

_MANIFEST = "scorer.json"


@dataclass(frozen=True)
class Scorer:
    """A fitted model with its feature encoder and the settings used to compute its features."""

    model_type: str
    model: RiskModel
    encoder: Encoder
    settings: FeatureSettings
    ltu_months: float
    model_id: str

    @classmethod
    def fit(
        cls,
        register: Register,
        split: LabelledSplit,
        spec: ModelSpec,
        feature_sets: Sequence[str] = FULL_SETS,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ) -> Self:
        """Build the split's feature matrix and fit on its training set. The model id is derived from the settings."""
        matrix = feature_matrix(register, split, feature_sets, settings)
        model_id = f"{spec.type}_{split.action_date}_{settings_digest(spec, feature_sets, settings, split, register.rules)}"
        return cls(
            spec.type,
            spec.train(matrix.train),
            matrix.encoder,
            settings,
            split.ltu_months,
            model_id,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically replace the scorer published at ``path``."""
        with VersionedFolder(spark, path).publish() as version_path:
            manifest = {
                "model_type": self.model_type,
                "model": self.model.save(version_path),
                "encoder": self.encoder.to_json(),
                "settings": asdict(self.settings)
                | {"history_limit": self.settings.history_limit.total_seconds()},
                "ltu_months": self.ltu_months,
                "model_id": self.model_id,
            }
            filesystem.write_json(spark, f"{version_path}/{_MANIFEST}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest scorer saved at ``path``. The saved scorer is self-contained."""
        version_path = VersionedFolder(spark, path).current()
        manifest = filesystem.read_json(spark, f"{version_path}/{_MANIFEST}")
        history_limit = timedelta(seconds=manifest["settings"]["history_limit"])
        return cls(
            manifest["model_type"],
            MODEL_TYPES[manifest["model_type"]].fitted.load(
                spark, version_path, manifest["model"]
            ),
            Encoder.from_json(manifest["encoder"]),
            FeatureSettings(**manifest["settings"] | {"history_limit": history_limit}),
            manifest["ltu_months"],
            manifest["model_id"],
        )

    def caseload(self, register: Register, as_of_date: date) -> DataFrame:
        """Return the spells open and not yet long-term on ``as_of_date``, with their raw features as of that date."""
        horizon = timedelta(
            days=math.ceil(self.ltu_months * SECONDS_PER_MONTH / SECONDS_PER_DAY)
        )
        split = ActionDateSplit(as_of_date, horizon, ltu_months=self.ltu_months)
        inputs = FeatureInputs(
            register, [split], self.encoder.features, self.settings
        ).stored()
        snapshots = inputs.snapshot_features(split, sides=[TEST])
        return snapshots.drop("side", "ltu").join(
            inputs.spell_features(split), "application_id"
        )

    def caseload_id(self, register: Register, as_of_date: date) -> str:
        """Return the ``train_test_id`` under which the scores for ``as_of_date`` are stored."""
        return f"caseload_{as_of_date}_{settings_digest(register.rules)}"

    def score_caseload(self, register: Register, as_of_date: date) -> DataFrame:
        """Score the caseload on ``as_of_date`` and return the result in the ``model_scores`` schema."""
        scored_df = self.score(self.caseload(register, as_of_date))
        return to_model_scores(
            scored_df, self.model_id, self.caseload_id(register, as_of_date)
        )

    def score(self, snapshots: DataFrame) -> DataFrame:
        """Score the snapshots, replacing their raw feature columns with ``prob``."""
        return self.model.score(FeatureMatrix(snapshots, self.encoder).rows())

    def score_registrations(self, spells: DataFrame) -> DataFrame:
        """Score cleaned spells from registration features only. Scoring is row-wise to support streaming input."""
        static_exprs = static_features()
        missing = [name for name in self.encoder.features if name not in static_exprs]
        if missing:
            raise ValueError(
                f"The model needs {missing}, which a registration alone doesn't give."
            )
        features = [static_exprs[name].alias(name) for name in self.encoder.features]
        return self.score(spells.select("application_id", "ute_id", *features))

"""Train, persist and load a study's families of presence models."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.models.boosting import (
    PRESENCE_BOOSTING,
    BoostingParams,
    PresenceModel,
    fit_presence_model,
)
from wildgrid.models.validation import Trial, Trials
from wildgrid.plans.origins import MODEL, STAGE
from wildgrid.plans.study import Stage, Study
from wildgrid.session import map_concurrently
from wildgrid.sources.tables import CorruptDataError
from wildgrid.species import plain_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelFamily:
    """One model per species, sharing the same predictors and train/test split (``examples``).

    The split is persisted alongside the models. Both stay unchanged until the family is retrained,
    regardless of changes to the source tables or to other families.
    """

    name: str
    examples: Callable[[Study], DataFrame]
    predictors: tuple[str, ...]
    species: tuple[str, ...]

    @property
    def split(self) -> Stage:
        """The pinned stage that holds the family's train/test split."""
        return Stage(f"models/{self.name}/split", self.examples, pinned=True)

    def of(self, *species: str) -> "ModelFamily":
        """Return a copy of this family restricted to the given species."""
        return replace(self, species=species)

    def file(self, species: str) -> str:
        """Return the path of a species' model, relative to the study's work directory."""
        return f"models/{self.name}/{plain_name(species)}.json"

    def examples_of(self, study: Study, species: str) -> DataFrame:
        """Return the train and test examples for one species."""
        if species not in self.species:
            raise ValueError(
                f"The {self.name} models cover {self.species}, not '{species}'."
            )
        examples_df = study.stored(self.split)
        saved_model = self._saved(study, species)
        if saved_model and saved_model.split_id != study.depend_on(
            STAGE, self.split.folder
        ):
            raise CorruptDataError(
                f"The {self.name} models lost their split; train them again."
            )
        return examples_df.filter(F.col("target_name") == species)

    def size(self, study: Study, species: str) -> BoostingParams:
        """Return the saved model's hyperparameters, or the defaults if no model is saved."""
        saved_model = self._saved(study, species)
        return saved_model.boosting if saved_model else PRESENCE_BOOSTING

    def train(self, study: Study, num_trees: int, max_depth: int) -> Trials:
        """Re-split the current features, then fit and save all models with the given settings."""
        study.replace(self.split)
        self._fit(
            study,
            self.species,
            replace(PRESENCE_BOOSTING, trees=num_trees, depth=max_depth),
        )
        return self.trials(study)

    def models(self, study: Study) -> dict[str, PresenceModel]:
        """Return the saved models by species, fitting only those missing or partially saved."""
        saved_models = {name: self._saved(study, name) for name in self.species}
        if missing_species := [
            name for name, model in saved_models.items() if model is None
        ]:
            self._fit(study, missing_species, PRESENCE_BOOSTING)
            return self.models(study)
        return saved_models

    def trials(self, study: Study) -> Trials:
        """Return each saved model with the split it was trained on, keyed by species."""
        models = self.models(study)
        return {
            (name,): Trial(self.examples_of(study, name), models[name])
            for name in models
        }

    def _saved(self, study: Study, species: str) -> PresenceModel | None:
        study.depend_on(MODEL, self.file(species))
        return PresenceModel.load(study.spark, study.path(self.file(species)))

    def _fit(
        self, study: Study, species: Sequence[str], params: BoostingParams
    ) -> None:
        examples_df = study.stored(self.split)
        split_id = study.depend_on(STAGE, self.split.folder)

        def fit_and_save(name: str) -> None:
            species_df = examples_df.filter(F.col("target_name") == name)
            model = replace(
                fit_presence_model(species_df, self.predictors, params),
                split_id=split_id,
            )
            model.save(study.spark, study.path(self.file(name)))
            study.depend_on(MODEL, self.file(name), anew=True)
            importances = sorted(model.importances.items(), key=lambda item: -item[1])
            log.info(
                "%s model of %s: imbalance ratio %s; importance by gain: %s",
                self.name,
                name,
                model.imbalance_ratio,
                ", ".join(
                    f"{predictor} {importance:.3f}"
                    for predictor, importance in importances
                ),
            )

        map_concurrently(study.spark, fit_and_save, species)

"""Model persistence, with one ``<name>_model`` directory per classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.models.classifiers import Classifier, Family
from riskloom.sources import files

_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class ModelStore:
    """Saves and loads classifiers.

    MLlib writes are not atomic, so an existing model directory may be incomplete. A manifest, written last, records
    the hyperparameters and the size of every part. A model only counts as saved if it matches its manifest.

    Complete single-stage MLlib pipelines can also be loaded, from the same directory or from one named after the
    estimator, such as ``LinearSVC_model``. Directories named after an estimator are never written to.
    """

    spark: SparkSession
    folder: str

    @property
    def transform_path(self) -> str:
        """The path of the feature transform that the models were trained with."""
        return f"{self.folder}/transform"

    @property
    def columns_path(self) -> str:
        """The path of the training CSV's schema (column names and types)."""
        return f"{self.folder}/columns.json"

    def path(self, family: Family) -> str:
        """Return the directory of a family's model."""
        return f"{self.folder}/{family.name}_model"

    def has(self, family: Family) -> bool:
        """Return whether the family's model is completely saved."""
        return (
            self._verified_manifest(family) is not None
            or self._complete_pipeline(family) is not None
        )

    def save(self, classifier: Classifier) -> None:
        """Save a classifier, overwriting its directory."""
        path = self.path(classifier.family)
        classifier.model.write().overwrite().save(path)
        part_sizes = {
            name: files.size_in_bytes(self.spark, f"{path}/{name}")
            for name in files.list_names(self.spark, path)
        }
        manifest = {
            "settings": classifier.settings,
            "renumbering": classifier.renumbering,
            "parts": part_sizes,
        }
        files.write_json(self.spark, f"{path}/{_MANIFEST_FILE}", manifest)

    def export(self, classifier: Classifier) -> None:
        """Like :meth:`save`, but write a single-stage pipeline that plain ``PipelineModel.load`` can read."""
        if classifier.renumbering:
            raise ValueError(
                f"{classifier.name} was fitted on category indexes with gaps, which plain Spark keeps"
            )
        PipelineModel([classifier.model]).write().overwrite().save(
            self.path(classifier.family)
        )

    def load(self, family: Family) -> Classifier:
        """Load a family's model, raising ``FileNotFoundError`` if it is missing or incomplete."""
        manifest = self._verified_manifest(family)
        if manifest is not None:
            model = family.model.load(self.path(family))
            return Classifier(
                family, model, manifest["settings"], manifest.get("renumbering", ())
            )
        if pipeline_path := self._complete_pipeline(family):
            return Classifier.of(family, PipelineModel.load(pipeline_path).stages[0])
        raise FileNotFoundError(
            f"the model {family.name} is missing or half-written in {self.path(family)}"
        )

    def load_all(self, families: Sequence[Family]) -> list[Classifier]:
        """Load several models concurrently."""
        return map_concurrently(self.spark, self.load, families)

    def _complete_pipeline(self, family: Family) -> str | None:
        """Return the path of a single-stage pipeline whose parts are all committed and non-empty, or ``None``."""

        def is_committed(directory: str) -> bool:
            part_files = [
                name
                for name in files.list_names(self.spark, directory)
                if name.startswith("part-")
            ]
            return bool(part_files) and all(
                files.size_in_bytes(self.spark, f"{directory}/{name}")
                for name in part_files
            )

        stage_subdirs = [
            "metadata",
            "data",
            *(["treesMetadata"] if hasattr(family.model, "trees") else []),
        ]
        for path in (
            self.path(family),
            f"{self.folder}/{family.estimator.__name__}_model",
        ):
            stages = files.list_names(self.spark, f"{path}/stages")
            required_dirs = [
                "metadata",
                *(
                    f"stages/{stage}/{subdir}"
                    for stage in stages
                    for subdir in stage_subdirs
                ),
            ]
            if len(stages) == 1 and all(
                is_committed(f"{path}/{subdir}") for subdir in required_dirs
            ):
                return path
        return None

    def _verified_manifest(self, family: Family) -> dict | None:
        path = self.path(family)
        if not files.exists(self.spark, f"{path}/{_MANIFEST_FILE}"):
            return None
        manifest = files.read_json(self.spark, f"{path}/{_MANIFEST_FILE}")
        actual_sizes = {
            name: files.size_in_bytes(self.spark, f"{path}/{name}")
            for name in manifest["parts"]
        }
        return manifest if actual_sizes == manifest["parts"] else None

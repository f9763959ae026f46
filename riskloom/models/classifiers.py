"""The six classifier families, their default hyperparameters and tuning grids, and functions to fit and score them."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.models.perceptron import fit_perceptrons, is_large
from riskloom.models.training_set import Codes, TrainingSet, renumbered

Hyperparameters = Mapping[str, int | float]

_MLLIB_PARAMS = {
    "depth": "maxDepth",
    "bins": "maxBins",
    "trees": "numTrees",
    "stages": "maxIter",
    "step": "stepSize",
    "iterations": "maxIter",
    "tolerance": "tol",
    "reg": "regParam",
    "l1_share": "elasticNetParam",
    "block_size": "blockSize",
}


@dataclass(frozen=True, eq=False)
class Family:
    """A classifier type with its default hyperparameters and tuning grid."""

    name: str
    estimator: type[Estimator]
    model: type[Model]
    defaults: Hyperparameters
    grid: Mapping[str, Sequence[int | float]]

    @property
    def gives_probability(self) -> bool:
        """Whether the score is the probability of class 1 rather than a signed margin."""
        return hasattr(self.estimator, "probabilityCol")

    @property
    def is_tree(self) -> bool:
        """Whether the model splits on binned features, and so treats categorical features as unordered."""
        return hasattr(self.estimator, "maxBins")

    @property
    def is_linear(self) -> bool:
        """Whether the model fits one coefficient per feature, using plain sums over the rows."""
        return hasattr(self.model, "coefficients")

    def candidates(self) -> list[Hyperparameters]:
        """Return every hyperparameter combination in the grid."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]


_TREE_DEFAULTS = {"depth": 5, "bins": 32}
_TREE_GRID = {"depth": (2, 5, 10), "bins": (10, 20, 40)}
_LINEAR_DEFAULTS = {"iterations": 100, "reg": 0.0, "tolerance": 1e-6}
_LINEAR_GRID = {"iterations": (10, 100, 1000), "reg": (0.1, 0.01)}

BOOSTED_TREES = Family(
    "boosted_trees",
    mllib.GBTClassifier,
    mllib.GBTClassificationModel,
    defaults={**_TREE_DEFAULTS, "stages": 20, "step": 0.1},
    grid=_TREE_GRID,
)
LINEAR_SVM = Family(
    "linear_svm",
    mllib.LinearSVC,
    mllib.LinearSVCModel,
    defaults=_LINEAR_DEFAULTS,
    grid=_LINEAR_GRID,
)
LOGISTIC = Family(
    "logistic",
    mllib.LogisticRegression,
    mllib.LogisticRegressionModel,
    defaults=_LINEAR_DEFAULTS,
    grid={**_LINEAR_GRID, "l1_share": (0.0, 0.5, 1.0)},
)
DECISION_TREE = Family(
    "decision_tree",
    mllib.DecisionTreeClassifier,
    mllib.DecisionTreeClassificationModel,
    defaults=_TREE_DEFAULTS,
    grid=_TREE_GRID,
)
RANDOM_FOREST = Family(
    "random_forest",
    mllib.RandomForestClassifier,
    mllib.RandomForestClassificationModel,
    defaults={**_TREE_DEFAULTS, "trees": 20},
    grid={**_TREE_GRID, "trees": (10, 50, 100)},
)
PERCEPTRON = Family(
    "perceptron",
    mllib.MultilayerPerceptronClassifier,
    mllib.MultilayerPerceptronClassificationModel,
    defaults={"iterations": 100, "block_size": 128},
    grid={"iterations": (100, 200, 300), "block_size": (128, 256)},
)

MODEL_FAMILIES = (
    BOOSTED_TREES,
    LINEAR_SVM,
    LOGISTIC,
    DECISION_TREE,
    RANDOM_FOREST,
    PERCEPTRON,
)
VOTING_FAMILIES = MODEL_FAMILIES[:-1]


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted model with its hyperparameters and any category index remapping it expects."""

    family: Family
    model: Model
    settings: Hyperparameters
    renumbering: Codes = ()

    @classmethod
    def of(cls, family: Family, model: Model) -> Classifier:
        """Wrap an externally fitted model, reading the hyperparameters from its MLlib params."""
        names = {**family.defaults, **family.grid}
        return cls(
            family,
            model,
            {name: model.getOrDefault(_MLLIB_PARAMS[name]) for name in names},
        )

    @property
    def name(self) -> str:
        """The family name, also used to name the model directory and the score column."""
        return self.family.name

    @property
    def iterations_used(self) -> int:
        """The number of solver iterations. Only available for a newly fitted linear model or small perceptron."""
        summary = self.model.summary
        return (summary() if callable(summary) else summary).totalIterations

    def parameters(self) -> dict[str, str]:
        """Return all of the model's MLlib params as strings, sorted by name."""
        return dict(
            sorted(
                (param.name, str(value))
                for param, value in self.model.extractParamMap().items()
            )
        )

    def tuned_parameters(self) -> list[str]:
        """Return the MLlib names of the params in the tuning grid."""
        return [_MLLIB_PARAMS[name] for name in self.family.grid]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append MLlib's output columns to a DataFrame with an ML vector in ``features``."""
        if not self.renumbering:
            return self.model.transform(df)
        df = df.withColumn(
            "renumbered", renumbered(F.col("features"), self.renumbering)
        )
        return self.model.transform(df, {self.model.featuresCol: "renumbered"}).drop(
            "renumbered"
        )

    def predict(self, score: Column) -> Column:
        """Threshold this model's score to get the predicted class, 0.0 or 1.0."""
        return (score > (0.5 if self.family.gives_probability else 0.0)).cast("double")


def perceptron_layers(n_features: int) -> list[int]:
    """Return the layer sizes: the input, two hidden layers of about half and a quarter its size, and two classes."""
    return [n_features, n_features // 2 + 1, n_features // 4 + 1, 2]


def has_enough_bins(
    family: Family, settings: Hyperparameters, training: TrainingSet
) -> bool:
    """Return whether every category of every categorical feature can have its own bin."""
    return (
        not family.is_tree
        or {**family.defaults, **settings}["bins"] >= training.min_bins
    )


def is_large_perceptron(family: Family, training: TrainingSet) -> bool:
    """Return whether this is a perceptron fit large enough to run its matrix multiplications in NumPy."""
    return hasattr(family.estimator, "layers") and is_large(
        perceptron_layers(training.width), training.n_rows
    )


def fit(
    family: Family,
    training: TrainingSet,
    settings: Hyperparameters | None = None,
    *,
    seed: int = SEED,
    widen_bins: bool = False,
) -> Classifier:
    """Fit one classifier on all rows using the family's defaults, overridden by ``settings``.

    Raises ``ValueError`` if a feature has more categories than bins, unless ``widen_bins`` allows adding enough bins.
    """
    hyperparams = {**family.defaults, **(settings or {})}
    if not has_enough_bins(family, hyperparams, training):
        if not widen_bins:
            raise ValueError(
                f"{family.name} has {hyperparams['bins']} bins, but the data needs {training.min_bins} bins"
            )
        hyperparams["bins"] = training.min_bins

    estimator = _build_estimator(family, hyperparams, training.width, seed)
    if family.is_tree:
        return Classifier(
            family,
            estimator.fit(training.rows_for_trees),
            hyperparams,
            training.renumbering,
        )
    if is_large_perceptron(family, training):
        return Classifier(
            family, fit_perceptrons([estimator], training)[0], hyperparams
        )
    return Classifier(
        family,
        estimator.fit(training.rows_for_sums if family.is_linear else training.rows),
        hyperparams,
    )


def fit_in_shared_passes(
    family: Family, training: TrainingSet, candidates: Sequence[Hyperparameters]
) -> list[Classifier]:
    """Like :func:`fit` for several large perceptrons, sharing one pass over the data per optimizer step."""
    param_sets = [{**family.defaults, **settings} for settings in candidates]
    models = fit_perceptrons(
        [
            _build_estimator(family, settings, training.width, SEED)
            for settings in param_sets
        ],
        training,
    )
    return [
        Classifier(family, model, settings)
        for model, settings in zip(models, param_sets, strict=True)
    ]


def _build_estimator(
    family: Family, settings: Hyperparameters, n_features: int, seed: int
) -> Estimator:
    params = {_MLLIB_PARAMS[name]: value for name, value in settings.items()}
    if hasattr(family.estimator, "seed"):
        params["seed"] = seed
    if hasattr(family.estimator, "layers"):
        params["layers"] = perceptron_layers(n_features)
    return family.estimator(labelCol="target", **params)


def _validate_feature_width(
    features: Column, classifiers: Sequence[Classifier]
) -> Column:
    """Return ``features``, failing on any vector whose width differs from the models'. Trees would not detect this."""
    widths = {
        classifier.name: classifier.model.numFeatures for classifier in classifiers
    }
    width, *other_widths = set(widths.values())
    if other_widths:
        raise ValueError(
            f"the models were fitted on vectors of different widths: {widths}"
        )
    error_message = F.format_string(
        f"the models take {width} slots, but a vector has %s", F.array_size(features)
    )
    return F.when(F.array_size(features) == width, features).otherwise(
        F.raise_error(error_message)
    )


def score_with_models(df: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Replace the ``features`` array with one score column per classifier, named after the classifier.

    The score is the probability of class 1, or the margin for models without probabilities. All models score each
    row in the same pass, so no join or shuffle is needed to align their results.
    """
    scored_df = df.withColumn(
        "features",
        array_to_vector(_validate_feature_width(F.col("features"), classifiers)),
    )
    for classifier in classifiers:
        output_col = (
            "probability" if classifier.family.gives_probability else "rawPrediction"
        )
        score = vector_to_array(output_col)[1].alias(classifier.name)
        scored_df = classifier.transform(scored_df).select(*scored_df.columns, score)
    return scored_df.drop("features")


def predict_with_models(df: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Like :func:`score_with_models`, but return predicted classes instead of scores."""
    predictions = {
        classifier.name: classifier.predict(F.col(classifier.name))
        for classifier in classifiers
    }
    return score_with_models(df, classifiers).withColumns(predictions)


def score(df: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Replace ``features`` with ``model, score, prediction``, returning one row per example and classifier."""
    result_structs = [
        F.struct(
            F.lit(classifier.name).alias("model"),
            F.col(classifier.name).alias("score"),
            classifier.predict(F.col(classifier.name)).alias("prediction"),
        )
        for classifier in classifiers
    ]
    passthrough_cols = df.drop("features").columns
    return score_with_models(df, classifiers).select(
        *passthrough_cols, F.inline(F.array(*result_structs))
    )


def score_with_baselines(
    df: DataFrame,
    classifiers: Sequence[Classifier],
    baselines: Sequence[Classifier],
    baseline_col: str,
) -> DataFrame:
    """Like :func:`score`, but add ``baseline_col`` with the score of the baseline model of the same name."""
    names = [baseline.name for baseline in baselines]
    baseline_df = score_with_models(
        df.withColumn("vector", F.col("features")), baselines
    )
    baseline_df = baseline_df.withColumn(
        baseline_col, F.map_from_arrays(F.lit(names), F.array(*names))
    ).drop(*names)
    scored_df = score(baseline_df.withColumnRenamed("vector", "features"), classifiers)
    return scored_df.withColumn(baseline_col, F.col(baseline_col)[F.col("model")])

"""Classifiers that implement the ``pyspark.ml`` API, for use in any ``Pipeline`` or ``CrossValidator``."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
)

from tabwright.functions.columns import column, sql_number, sql_sum
from tabwright.operators.classifiers.bayes import fit_bayes
from tabwright.operators.classifiers.boosting import fit_boosting
from tabwright.operators.classifiers.decision_trees import fit_trees
from tabwright.operators.classifiers.forests import fit_forests
from tabwright.operators.classifiers.knn import fit_knn
from tabwright.operators.classifiers.logistic import fit_logistic
from tabwright.operators.classifiers.networks import fit_networks
from tabwright.operators.classifiers.storage import load_model, save_model
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.pipelines.stages import Disassemble, Plain
from tabwright.operators.sampling import MAX_CLASSES, TAG, TRAIN
from tabwright.runtime import collect_bounded, materialize
from tabwright.sources.output import Output

FAMILIES = {
    "naive_bayes": fit_bayes,
    "logistic": fit_logistic,
    "tree": fit_trees,
    "knn": fit_knn,
    "forest": fit_forests,
    "boosting": fit_boosting,
    "mlp": fit_networks,
}


class _PredictorParams(Plain, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Column parameters shared by a classifier and its model."""


class NearestMean(_PredictorParams, Estimator):
    """A nearest-centroid classifier that learns the mean vector of each class."""

    def _fit(self, dataset: DataFrame) -> NearestMeanModel:
        by_label = dataset.groupBy(column(self.getLabelCol()).cast("double"))
        means = collect_bounded(
            by_label.agg(Summarizer.mean(column(self.getFeaturesCol()))),
            MAX_CLASSES,
            "classes",
        )
        if len(means) < 2:
            raise ValueError(
                f"Training needs at least two classes, found {[label for label, _ in means]}."
            )
        return self._copyValues(
            NearestMeanModel(
                means=sorted([label, mean.tolist()] for label, mean in means)
            )
        )


class NearestMeanModel(_PredictorParams, Model):
    """Predicts the class with the nearest mean, breaking ties by lowest label.

    It also adds ``margin``: the squared distance to the lowest label's mean minus that to the nearest other mean.
    """

    means = Param(
        Params._dummy(), "means", "each class with its mean vector, by ascending label"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def squared_distance(mean: list[float]) -> Column:
            diffs = [
                f"(_point[{i}] - {sql_number(value)})" for i, value in enumerate(mean)
            ]
            return expr(sql_sum(f"{diff} * {diff}" for diff in diffs))

        labels, means = map(list, zip(*self.getOrDefault(self.means)))
        points = dataset.withColumn(
            "_point", vector_to_array(column(self.getFeaturesCol()))
        )
        with_distances = points.withColumn(
            "_squares", array(*map(squared_distance, means))
        )
        nearest_idx = expr("int(array_position(_squares, array_min(_squares))) - 1")
        margin = expr(f"_squares[0] - array_min(slice(_squares, 2, {len(labels)}))")
        output_columns = {
            "margin": margin,
            self.getPredictionCol(): get(lit(labels), nearest_idx),
        }
        return with_distances.withColumns(output_columns).drop("_point", "_squares")


class _FamilyParams(_PredictorParams):
    family = Param(Params._dummy(), "family", f"one of {', '.join(FAMILIES)}")
    setting = Param(Params._dummy(), "setting", "the family's parameters by name")
    idCol = Param(
        Params._dummy(),
        "idCol",
        "a column of unique ids; without it the rows are numbered and checkpointed",
    )

    def _cases(self, dataset: DataFrame, features: list[str]) -> DataFrame:
        if self.isSet(self.idCol):
            with_ids = dataset.withColumn("_id", column(self.getOrDefault(self.idCol)))
        else:
            with_ids = materialize(
                dataset.withColumn("_id", monotonically_increasing_id())
            )
        points = with_ids.withColumn("_point", column(self.getFeaturesCol()))
        return Disassemble(inputCol="_point", outputCols=features).transform(points)


class FamilyClassifier(_FamilyParams, Estimator):
    """Wraps a tabwright classifier as an estimator, e.g. ``FamilyClassifier(family="knn", setting={"k": 5})``."""

    def _fit(self, dataset: DataFrame) -> FamilyModel:
        n_features = len(dataset.select(column(self.getFeaturesCol())).first()[0])
        features = [f"_feature_{i}" for i in range(n_features)]
        train_df = self._cases(dataset, features).withColumn(TAG, lit(TRAIN))
        model = self._copyValues(FamilyModel())
        fit = FAMILIES[self.getOrDefault(self.family)]
        (model.fitted,) = fit(
            LabelledDataset.of(train_df, self.getLabelCol(), "_id", features),
            [self.getOrDefault(self.setting)],
        )
        return model


class FamilyModel(_FamilyParams, Model):
    """Wraps a ``fitted`` tabwright classifier, which is saved alongside the parameters."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = list(self.fitted.features)
        features_df = self._cases(dataset, features)
        predictions = self.fitted.predict(features_df.select("_id", *features), "_id")
        predictions = predictions.select(
            "_id", col("prediction").cast("double").alias(self.getPredictionCol())
        )
        return features_df.drop(*features).join(predictions, "_id").drop("_id")

    def write(self) -> DefaultParamsWriter:
        return _FamilyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FamilyReader(cls)


class _FamilyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.fitted, Output(self.sparkSession, f"{path}/fitted"))


class _FamilyReader(DefaultParamsReader):
    def load(self, path: str) -> FamilyModel:
        model = super().load(path)
        model.fitted = load_model(Output(self.sparkSession, f"{path}/fitted"))
        return model

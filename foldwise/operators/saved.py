"""Saving and loading: models made of other models, and the fitted models of all folds as one set.

A set of fold models is only complete with its manifest, which is written last and says how many models there are and
how large each is. Loading checks both, so that a missing or cut model stops the job instead of changing a mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ComposedModel(Model, MLWritable, MLReadable):
    """A model made of fitted models and plain values; it saves and loads as one, also inside a pipeline.

    Subclasses say what they hold: ``parts`` returns (values that JSON can hold, models), and ``of_parts`` takes them back.
    """

    def parts(self) -> tuple[dict[str, object], list]:
        raise NotImplementedError

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "ComposedModel":
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _ComposedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ComposedReader(cls)


class _ComposedWriter(MLWriter):
    def __init__(self, model: ComposedModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        values, models = self.model.parts()
        for i, part in enumerate(models):
            part.save(f"{path}/part-{i}")
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"values": values, "parts": len(models)})


class _ComposedReader(MLReader):
    def __init__(self, kind: type[ComposedModel]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ComposedModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self.kind.of_parts(about["values"], [load_model(self.sparkSession, f"{path}/part-{i}") for i in range(about["parts"])])


def load_model(spark: SparkSession, path: str):
    """A saved model of any class."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


def model_size(model) -> int:
    """Tree nodes or coefficients of a model, to tell whether all of it was read back."""
    if isinstance(model, PipelineModel):
        return sum(map(model_size, model.stages))
    for name in ("totalNumNodes", "numNodes"):
        if hasattr(model, name):
            return int(getattr(model, name))
    if isinstance(model, ComposedModel):
        return len(getattr(model, "coefficients", ())) + sum(map(model_size, model.parts()[1]))
    if hasattr(model, "coefficientMatrix"):
        return model.coefficientMatrix.numRows * model.coefficientMatrix.numCols
    return model.coefficients.size if hasattr(model, "coefficients") else 0


_MANIFEST = "fold int, folds int, size long"


def save_fold_models(spark: SparkSession, models: Sequence, path: str) -> None:
    """Save one fitted model per fold in the new folder ``path``, its manifest last."""
    for fold, model in enumerate(models):
        model.save(f"{path}/fold-{fold}")
    rows = [(fold, len(models), model_size(model)) for fold, model in enumerate(models)]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.json(f"{path}/manifest")


def load_fold_models(spark: SparkSession, path: str) -> list:
    """The models of all folds, in their order; an error if any of them is missing or not whole."""
    rows = spark.read.schema(_MANIFEST).json(f"{path}/manifest").orderBy("fold").collect()
    if not rows or [row.fold for row in rows] != list(range(rows[0].folds)):
        raise ValueError(f"{path}: the manifest does not list every fold")
    models = []
    for row in rows:
        model = load_model(spark, f"{path}/fold-{row.fold}")
        if model_size(model) != row.size:
            raise ValueError(f"{path}: the model of fold {row.fold} is incomplete")
        models.append(model)
    return models


def with_probabilities(models: Sequence, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with the positive probability by each classifier, in one pass, and the names of these columns."""
    out, names = rows, [f"__prob_{i}" for i in range(len(models))]
    for name, model in zip(names, models):
        scored = model.transform(out)
        made = [column for column in scored.columns if column not in out.columns]
        out = scored.withColumn(name, vector_to_array("probability")[1]).drop(*made)
    return out, names


class StackedModel(ComposedModel):
    """A classifier on the positive probabilities of other classifiers, saved and loaded with them."""

    def __init__(self, members: Sequence, final) -> None:
        super().__init__()
        self.members, self.final = list(members), final

    def parts(self) -> tuple[dict[str, object], list]:
        return {}, [*self.members, self.final]

    @classmethod
    def of_parts(cls, values: dict[str, object], models: list) -> "StackedModel":
        return cls(models[:-1], models[-1])

    def _transform(self, df: DataFrame) -> DataFrame:
        scored, names = with_probabilities(self.members, df)
        features = self.final.getFeaturesCol()
        beside = f"__{features}"
        stacked = VectorAssembler(inputCols=names, outputCol=features).transform(scored.withColumnRenamed(features, beside))
        return self.final.transform(stacked).drop(features, *names).withColumnRenamed(beside, features)


def score_folds(models: Sequence, rows: DataFrame, key: str) -> DataFrame:
    """(key, fold_probs, prob): the positive probability by each classifier, in order, and their mean."""
    out, names = with_probabilities(models, rows)
    probs = [F.col(name) for name in names]
    return out.select(key, F.array(*probs).alias("fold_probs"), (sum(probs[1:], probs[0]) / float(len(models))).alias("prob"))

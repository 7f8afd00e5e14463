"""A conversion classifier over featurized rows, saved with everything scoring needs.

Model input is built from the featurized columns with column expressions:

* a bag of tokens ``{slot}:{id}`` for every non-zero flat user / item id, the
  ids of all kept events of each history domain, their time buckets, and
  the hour and day of the sample, hashed by ``HashingTF`` into a sparse vector;
* the flat dense features (NaN as 0) and ``log1p`` of each domain length.

The fitted ``PipelineModel`` (hashing, assembly, logistic regression) is
saved in a model folder together with the manifest, the truncation policy
and the settings; scoring loads all three and never re-infers them from the
scored data. Fitting and scoring are distributed MLlib jobs; only the model
coefficients reach the driver.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field
from typing import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.manifest import DEFAULT_MASK_THRESHOLD, DEFAULT_MAX_LENS, Manifest
from convspark.operators import features as feat
from convspark.sources import sinks


@dataclass
class ModelSettings:
    """Settings saved with a model; scoring rebuilds the same input from them."""

    policies: dict[str, str]
    max_lens: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_MAX_LENS))
    mask_threshold: int | None = DEFAULT_MASK_THRESHOLD
    num_features: int = 1 << 16
    max_iter: int = 20
    reg_param: float = 1e-4
    positive_weight: float | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "ModelSettings":
        return cls(**json.loads(text))


def _tokens(prefix: str, ids: Column) -> Column:
    """``prefix:id`` for the non-zero ids of a list."""
    return F.transform(F.filter(ids, lambda v: v > 0), lambda v: F.concat(F.lit(prefix + ":"), v.cast("string")))


def _slot_tokens(prefix: str, ids: Column) -> Column:
    """``prefix{slot}:id`` for the non-zero ids of a flat vector, keeping the slot."""
    tagged = F.transform(ids, lambda v, i: F.when(v > 0, F.concat(F.lit(prefix), i.cast("string"), F.lit(":"), v.cast("string"))))
    return F.filter(tagged, lambda t: t.isNotNull())


def model_input(featurized: DataFrame, manifest: Manifest, settings: ModelSettings) -> DataFrame:
    """Add ``tokens`` (array<string>) and ``dense`` (vector) to featurized rows."""
    parts = [_slot_tokens("u", F.col("user_int")), _slot_tokens("i", F.col("item_int"))]
    for d in manifest.domains():
        name = d.name
        for j, side in enumerate(d.sides):
            parts.append(_tokens(f"{name}.{side.fid}", F.get(F.col(name), j)))
        parts.append(_tokens(f"{name}.t", F.col(f"{name}_time_bucket").cast("array<bigint>")))
    parts.append(F.array(F.concat(F.lit("h:"), F.col("hour_of_day").cast("string"))))
    parts.append(F.array(F.concat(F.lit("w:"), F.col("day_of_week").cast("string"))))
    tokens = F.concat(*parts)
    dense_vals = F.transform(F.col("user_dense"), lambda x: F.when(F.isnan(x), F.lit(0.0)).otherwise(x.cast("double")))
    lens = F.array(*[F.log1p(F.col(f"{d.name}_len").cast("double")) for d in manifest.domains()])
    dense = array_to_vector(F.concat(dense_vals, lens))
    out = featurized.withColumn("tokens", tokens).withColumn("dense", dense)
    # the declared width lets the assembler run without looking at rows (streams included)
    return VectorSizeHint(inputCol="dense", size=dense_width(manifest), handleInvalid="error").transform(out)


def dense_width(manifest: Manifest) -> int:
    """Width of the ``dense`` input: the declared dense dims plus one length per domain."""
    return sum(f.dim or 1 for f in manifest.family("user_dense")) + len(manifest.domains())


def _pipeline(settings: ModelSettings) -> Pipeline:
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=settings.max_iter, regParam=settings.reg_param,
        standardization=False,
    )
    if settings.positive_weight is not None:
        lr.setWeightCol("_weight")
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=settings.num_features),
            VectorAssembler(inputCols=["hashed", "dense"], outputCol="features"),
            lr,
        ]
    )


def vectors(featurized: DataFrame, manifest: Manifest, settings: ModelSettings, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the sparse ``features`` of featurized rows: what the solver reads in every pass."""
    hashing, assembler, _ = _pipeline(settings).getStages()
    hashed = hashing.transform(model_input(featurized, manifest, settings))
    # the assembler describes every single feature in the schema, which each task of every pass would have to read
    width = {"ml_attr": {"num_attrs": settings.num_features + dense_width(manifest)}}
    return assembler.transform(hashed).select(*keep, F.col("features").alias("features", metadata=width))


def fit(train: DataFrame, settings: ModelSettings) -> PipelineModel:
    """Fit the classifier on the ``vectors`` of training rows (``label`` 0/1).

    Hashing and assembly are row-wise, so the fitted stages form the same
    ``PipelineModel`` that ``Pipeline.fit`` on featurized rows would return.
    """
    data = train.select("features", F.col("label").cast("double").alias("label"))
    if settings.positive_weight is not None:
        data = data.withColumn("_weight", F.when(F.col("label") == 1.0, F.lit(settings.positive_weight)).otherwise(F.lit(1.0)))
    hashing, assembler, lr = _pipeline(settings).getStages()
    return PipelineModel(stages=[hashing, assembler, lr.fit(data)])


def _with_logit(scored: DataFrame, keep: list[str]) -> DataFrame:
    return scored.select(*keep, F.get(vector_to_array(F.col("rawPrediction")), 1).alias("logit"))


def score_vectors(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``logit`` for rows that have their ``vectors``."""
    return _with_logit(model.stages[-1].transform(rows), keep)


def score(model: PipelineModel, featurized: DataFrame, manifest: Manifest, settings: ModelSettings, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``logit`` for featurized rows."""
    return _with_logit(model.transform(model_input(featurized, manifest, settings)), keep)


def save(model: PipelineModel, path: str, manifest: Manifest, settings: ModelSettings) -> None:
    """Save the pipeline with its manifest and settings (policy included) beside it."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    sinks.write_text(spark, os.path.join(path, "manifest.json"), manifest.to_json())
    sinks.write_text(spark, os.path.join(path, "settings.json"), settings.to_json())


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect())


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, Manifest, ModelSettings]:
    """The saved pipeline, manifest and settings of a model folder."""
    model = PipelineModel.load(os.path.join(path, "pipeline"))
    manifest = Manifest.from_json(_read_text(spark, os.path.join(path, "manifest.json")))
    settings = ModelSettings.from_json(_read_text(spark, os.path.join(path, "settings.json")))
    return model, manifest, settings


def featurize_for(rows: DataFrame, manifest: Manifest, settings: ModelSettings, training: bool, keep: list[str]) -> DataFrame:
    """Featurize rows exactly as the model was trained: saved manifest, policy, lengths and mask."""
    return feat.featurize(
        rows, manifest, settings.policies, settings.max_lens, training=training,
        threshold=settings.mask_threshold, keep=keep,
    )


def policies_dict(policies: Mapping[str, str]) -> dict[str, str]:
    return {k: str(v) for k, v in sorted(policies.items())}

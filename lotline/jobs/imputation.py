"""Impute missing prices and districts so that filters do not have to exclude incomplete listings.

Labeled listings are split into ``train`` and ``test`` by a hash of their path. Models are fitted on the training set
only, and their test error is saved alongside that of a naive baseline.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    md5,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lotline.functions.listing import district_number, is_positive_and_finite
from lotline.functions.vectors import is_usable
from lotline.operators.filtering import get_first_chunks
from lotline.operators.lookup import LookupTable
from lotline.operators.scoring import as_matrix
from lotline.operators.search import usable
from lotline.sources.collection import (
    CollectionSnapshot,
    get_vector_space,
    with_vector_space,
)
from lotline.sources.scratch import cached, materialize
from lotline.sources.snapshots import Snapshot, Table

log = logging.getLogger(__name__)

_PRICE_FIT_ITERATIONS = 3
# When refitting, a listing with a log-price residual of this size gets a weight of 0.5.
_TYPICAL_LOG_ERROR = 0.25
_AREA_BINS = 16
# Prior strength, in listings, for shrinking per-district estimates toward the global estimate.
_PRIOR_LISTINGS = 3
_MIN_VARIANCE = 1e-6
# All districts are scored. Their profiles are sent to tasks in blocks of roughly this size, one block per pass.
DISTRICTS_PER_PASS = 8192

PRICE_OFFSETS = Table("price_offsets", {"_district": "bigint", "_offset": "double"})
DISTRICT_PROFILES = Table(
    "district_profiles",
    {
        "district": "bigint",
        "listings": "bigint",
        "mean": "array<double>",
        "variance": "array<double>",
    },
)


@dataclass(frozen=True)
class ImputationResult:
    """All listings with their split (``role``) and prediction, plus error metrics on the test set."""

    listings: DataFrame
    errors: Mapping[str, float | None]


def _assign_split(is_known: Column, unlabeled_role: str) -> Column:
    is_test = substring(md5("doc_path"), 1, 1).isin("0", "1", "2")
    return when(is_known, when(is_test, "test").otherwise("train")).otherwise(
        unlabeled_role
    )


def _normalized_embedding(size: int) -> Column:
    """Return the L2-normalized embedding, or a zero vector if it is unusable."""
    vector = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    normalized = zip_with(
        vector, array_repeat(norm, size), lambda x, divisor: x / divisor
    )
    return when(is_usable(col("embedding"), size), normalized).otherwise(
        array_repeat(lit(0.0), size)
    )


def _one_hot(index: Column, num_categories: int) -> Column:
    return array_insert(
        array_repeat(lit(0.0), num_categories - 1), (index + 1).cast("int"), lit(1.0)
    )


def _with_price_features(listings: DataFrame, size: int) -> DataFrame:
    """Add price features. Log area is also binned so that misparsed areas, such as 5 sq m, do not skew the fit."""
    log_area = zeroifnull(ln("area"))
    area_bin = _one_hot(least(floor(log_area * 2), lit(_AREA_BINS - 1)), _AREA_BINS)
    features = array_to_vector(
        concat(_normalized_embedding(size), array(log_area), area_bin)
    )
    district = coalesce(district_number(col("location")), lit(-1))
    return listings.withColumns({"features": features, "_district": district})


def _empty_snapshot(collection: CollectionSnapshot, folder: str) -> Snapshot:
    return with_vector_space(
        Snapshot.latest(collection.chunks.sparkSession, folder).emptied(),
        collection.space,
    )


def _load_model_snapshot(spark: SparkSession, folder: str, table: Table) -> Snapshot:
    snapshot = Snapshot.latest(spark, folder)
    if not snapshot.parts_of(table):
        raise FileNotFoundError(f"There is no such model in {folder}")
    return snapshot


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression on log price with per-district offsets. Estimates are clipped to the training price range."""

    regression: LinearRegressionModel
    offsets: LookupTable
    size: int
    lowest: float
    highest: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        snapshot = _load_model_snapshot(spark, folder, PRICE_OFFSETS)
        regression = LinearRegressionModel.load(
            f"{folder}/{snapshot.properties['model']}"
        )
        offsets = LookupTable.of(snapshot.read(PRICE_OFFSETS))
        return cls(
            regression,
            offsets,
            get_vector_space(snapshot).size,
            *snapshot.properties["price_range"],
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add ``estimated_price`` from ``area``, ``location`` and ``embedding``, any of which may be null."""
        predictions = _with_prediction(
            _with_price_features(listings, self.size), self.regression, self.offsets
        )
        # Round away floating-point differences from the summation order across tasks, keeping output deterministic.
        estimate = least(
            greatest(exp(F.round("prediction", 3)), lit(self.lowest)), lit(self.highest)
        )
        return predictions.select(*listings.columns, estimate.alias("estimated_price"))


def _with_prediction(
    examples: DataFrame, regression: LinearRegressionModel, offsets: LookupTable
) -> DataFrame:
    predictions = offsets.attach_to(
        regression.transform(examples), "_district", "left"
    ).fillna({"_offset": 0})
    return predictions.withColumn("prediction", col("prediction") + col("_offset"))


def _fit_log_price(
    train_df: DataFrame, size: int, train_count: int
) -> tuple[LinearRegressionModel, LookupTable]:
    """Alternately fit the regression and the district offsets, downweighting price outliers on each iteration."""
    estimator = LinearRegression(
        weightCol="weight", solver="normal", regParam=0.001 + 20 / train_count
    )
    examples = _with_price_features(train_df, size).select(
        "features", "_district", ln("price").alias("log_price")
    )
    residual = col("log_price") - col("prediction")
    weight = col("weight")
    offset = F.round(
        F.sum(weight * residual) / (F.sum(weight) + _PRIOR_LISTINGS), 6
    ).alias("_offset")
    refit = {
        "label": col("log_price") - col("_offset"),
        "weight": 1 / (1 + (residual / _TYPICAL_LOG_ERROR) ** 2),
    }
    with cached(examples):
        weighted_df = examples.withColumns(
            {"label": col("log_price"), "weight": lit(1.0)}
        )
        for _ in range(_PRICE_FIT_ITERATIONS):
            regression = estimator.fit(weighted_df)
            offsets = LookupTable.of(
                regression.transform(weighted_df).groupBy("_district").agg(offset)
            )
            weighted_df = (
                _with_prediction(examples, regression, offsets)
                .withColumns(refit)
                .drop("prediction")
            )
    return regression, offsets


def estimate_prices(collection: CollectionSnapshot, model_dir: str) -> ImputationResult:
    """Train and save a :class:`PriceModel`, and apply it to every listing.

    The error metric is the median of ``|ln(estimate / price)|``. The baseline predicts the median training price.
    """
    chunks = get_first_chunks(collection.chunks).select(
        "doc_path", "price", "area", "location", "embedding"
    )
    listings = materialize(
        chunks.withColumn(
            "role", _assign_split(is_positive_and_finite(col("price")), "unpriced")
        )
    )
    train_df = listings.where(col("role") == "train")
    train_count, min_price, max_price, median_price = train_df.agg(
        count("*"), F.min("price"), F.max("price"), percentile_approx("price", 0.5)
    ).first()
    if not train_count:
        return ImputationResult(
            listings.withColumn("estimated_price", lit(None).cast("double")), {}
        )

    size = collection.space.size
    model = PriceModel(
        *_fit_log_price(train_df, size, train_count), size, min_price, max_price
    )
    predictions = {"model": col("estimated_price"), "baseline": lit(median_price)}
    log_errors = {
        name: F.abs(ln(pred) - ln("price")) for name, pred in predictions.items()
    }
    metrics = (
        percentile_approx(error, 0.5).alias(name) for name, error in log_errors.items()
    )
    errors = (
        model.apply(listings.where(col("role") == "test"))
        .agg(*metrics)
        .first()
        .asDict()
    )
    model_path = f"model/{uuid.uuid4().hex}"
    model.regression.save(f"{model_dir}/{model_path}")
    snapshot = _empty_snapshot(collection, model_dir).append(
        PRICE_OFFSETS, model.offsets.rows
    )
    snapshot.with_properties(
        model=model_path, price_range=[min_price, max_price], errors=errors
    ).commit()
    log.info("Median log error of prices on test listings: %s", errors)
    return ImputationResult(model.apply(listings), errors)


@dataclass(frozen=True)
class DistrictModel:
    """Gaussian naive Bayes classifier over normalized embeddings, stored as one profile row per district.

    ``shared_variance`` is the pooled within-district variance, which regularizes districts with few listings.
    """

    profiles: DataFrame
    shared_variance: float
    size: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DistrictModel:
        snapshot = _load_model_snapshot(spark, folder, DISTRICT_PROFILES)
        return cls(
            snapshot.read(DISTRICT_PROFILES),
            snapshot.properties["shared_variance"],
            get_vector_space(snapshot).size,
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_district`` from ``embedding``."""
        num_passes = math.ceil(self.profiles.count() / DISTRICTS_PER_PASS)
        df = listings.withColumn(
            "_best", lit(None).cast("struct<fit: double, district: bigint>")
        )
        for bucket in range(num_passes):
            if len(
                block := self.profiles.where(
                    pmod(xxhash64("district"), lit(num_passes)) == bucket
                ).toArrow()
            ):
                df = materialize(df) if bucket else df
                df = df.withColumn(
                    "_best",
                    greatest("_best", self._likeliest(block.sort_by("district"))),
                )
        return df.select(
            *listings.columns, col("_best.district").alias("predicted_district")
        )

    def _likeliest(self, profiles: pa.Table) -> Column:
        districts = profiles["district"].to_numpy()
        counts = profiles["listings"].to_numpy()[:, None]
        mean, sample_var = (
            as_matrix(profiles[name]).round(9) for name in ("mean", "variance")
        )
        variance = (
            (counts - 1) * sample_var + _PRIOR_LISTINGS * self.shared_variance
        ) / (counts - 1 + _PRIOR_LISTINGS)
        # The log-likelihood is linear in the normalized embedding's components and their squares.
        coefficients = np.hstack([mean / variance, -0.5 / variance]).T
        intercepts = np.log(counts[:, 0]) - 0.5 * (
            mean**2 / variance + np.log(variance)
        ).sum(axis=1)

        @arrow_udf("fit double, district bigint")
        def predict_district(embeddings: pa.Array) -> pa.Array:
            vectors = as_matrix(embeddings)
            blocks = np.array_split(
                np.hstack([vectors, vectors**2]),
                1 + len(vectors) * len(intercepts) // (1 << 21),
            )
            block_scores = (block @ coefficients + intercepts for block in blocks)
            best = [
                (scores.max(axis=1), districts[scores.argmax(axis=1)])
                for scores in block_scores
            ]
            return pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*best))), ["fit", "district"]
            )

        return predict_district(_normalized_embedding(self.size))


def infer_districts(collection: CollectionSnapshot, model_dir: str) -> ImputationResult:
    """Train and save a :class:`DistrictModel` on all training districts, and apply it to listings with usable vectors.

    The error metric is the misclassification rate. The baseline predicts the most frequent district.
    """
    size = collection.space.size
    chunks = usable(get_first_chunks(collection.chunks), size)
    examples = chunks.select(
        "doc_path", "embedding", district_number(col("location")).alias("district")
    )
    listings = materialize(
        examples.withColumn("role", _assign_split(isnotnull("district"), "unlabelled"))
    )
    moments = (
        Summarizer.metrics("mean", "variance")
        .summary(array_to_vector(_normalized_embedding(size)))
        .alias("moments")
    )
    stats_df = (
        listings.where(col("role") == "train")
        .groupBy("district")
        .agg(count("*").alias("listings"), moments)
    )
    stats_df = stats_df.withColumns(
        {name: vector_to_array(col("moments")[name]) for name in ("mean", "variance")}
    )
    snapshot = _empty_snapshot(collection, model_dir).append(
        DISTRICT_PROFILES, stats_df
    )
    if not snapshot.added_count(DISTRICT_PROFILES):
        return ImputationResult(
            listings.withColumn("predicted_district", lit(None).cast("bigint")), {}
        )

    profiles = snapshot.read(DISTRICT_PROFILES)
    dof = col("listings") - 1
    mean_var = aggregate("variance", lit(0.0), lambda acc, x: acc + x) / size
    pooled_var = greatest(
        F.round(try_divide(F.sum(dof * mean_var), F.sum(dof)), 9), lit(_MIN_VARIANCE)
    )
    shared_variance, majority_class = profiles.agg(
        pooled_var, F.min(struct(-dof, "district"))["district"]
    ).first()
    model = DistrictModel(profiles, shared_variance, size)
    predictions = {"model": col("predicted_district"), "baseline": lit(majority_class)}
    metrics = (
        avg((pred != col("district")).cast("int")).alias(name)
        for name, pred in predictions.items()
    )
    errors = (
        model.apply(listings.where(col("role") == "test"))
        .agg(*metrics)
        .first()
        .asDict()
    )
    snapshot.with_properties(shared_variance=shared_variance, errors=errors).commit()
    log.info("Share of wrong districts on test listings: %s", errors)
    return ImputationResult(model.apply(listings), errors)

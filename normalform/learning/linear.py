"""Linear models that tolerate missing values, outliers and wrong units without dropping rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    floor,
    inline,
    lit,
    log2,
    percentile,
    rint,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from normalform.functions.constants import typed_literal
from normalform.operators.reshape import unpivot

# Values beyond this robust z-score are treated as errors, such as a wrong unit.
MAX_Z_SCORE = 8

# Weights are rounded to mask floating-point noise from non-deterministic summation order.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class RobustScale:
    """A column's median and an outlier-resistant estimate of its standard deviation."""

    center: float = 0.0
    spread: float = 1.0

    def standardize(self, value: Column) -> Column:
        """Return the robust z-score of `value`, or null if it is missing or an outlier."""
        z_score = (value - self.center) / self.spread
        return when(F.abs(z_score) <= MAX_Z_SCORE, z_score)

    def restore(self, z_score: Column) -> Column:
        return z_score * self.spread + self.center


@dataclass(frozen=True)
class LinearModel:
    """Intercept and weights of a linear model over the `features` array column."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    def score(self) -> Column:
        terms = zip_with(
            "features",
            typed_literal(list(self.weights), "array<double>"),
            _product_or_zero,
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, RobustScale]:
    """Fit a `RobustScale` for each of `columns` in a single pass.

    Values are first quantized to ten significant bits. This bounds the aggregation state of the
    exact percentile, which, unlike an approximate sketch, is independent of row order.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    value = col("value")
    step = F.pow(2, floor(log2(F.abs(value))) - 9)
    quantized = zeroifnull(rint(try_divide(value, step)) * step)
    percentiles = (
        unpivot(numeric_df, [], "name", "value")
        .where(F.abs(value) < 1e150)
        .groupBy("name")
        .agg(percentile(quantized, [0.05, 0.5, 0.95]))
    )
    scales = dict.fromkeys(columns, RobustScale())
    for name, (p05, median, p95) in percentiles.collect():
        # The central 90% of a normal distribution spans 3.29 standard deviations.
        scales[name] = RobustScale(median, (p95 - p05) / 3.29 or 1.0)
    return scales


def with_features(
    df: DataFrame,
    scales: dict[str, RobustScale],
    cat_cols: Sequence[str] = (),
    curved: bool = False,
) -> DataFrame:
    """Add a `features` array of z-scores, missing-value indicators and hashed categorical columns.

    `curved` adds quadratic terms, for variables where both high and low extremes matter.
    """
    z_scores = array(*(scale.standardize(col(name)) for name, scale in scales.items()))
    feature_arrays = [
        transform("_scores", zeroifnull),
        transform("_scores", lambda score: score.isNull().cast("double")),
    ]
    if curved:
        feature_arrays.append(
            transform("_scores", lambda score: _product_or_zero(score, score))
        )
    scaled_df = df.withColumn("_scores", z_scores)
    if cat_cols:
        hasher = FeatureHasher(
            numFeatures=64, inputCols=list(cat_cols), outputCol="_hashed"
        )
        scaled_df = hasher.transform(scaled_df)
        feature_arrays.append(vector_to_array(col("_hashed")))
    return scaled_df.select(*df.columns, concat(*feature_arrays).alias("features"))


def fit_linear(df: DataFrame, label: Column) -> LinearModel:
    """Fit a least-squares regression on the rows with a non-null `label`."""
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    return _fit(estimator, df.select("features", label.cast("double").alias("label")))


def fit_logistic(df: DataFrame, successes: Column, trials: Column) -> LinearModel:
    """Fit a logistic regression on binomial counts: `successes` out of `trials` per row."""
    outcomes = [
        struct(lit(label).alias("label"), weight.cast("double").alias("weight"))
        for label, weight in ((1.0, successes), (0.0, trials - successes))
    ]
    examples = df.select("features", inline(array(*outcomes))).where(col("weight") > 0)
    return _fit(
        LogisticRegression(weightCol="weight", regParam=0.02, maxIter=30), examples
    )


def _fit(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame
) -> LinearModel:
    labelled = examples.where(col("label").isNotNull())
    if labelled.isEmpty():
        return LinearModel()
    model = estimator.fit(
        labelled.withColumn("features", array_to_vector(col("features")))
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    return LinearModel(round(model.intercept, _WEIGHT_DECIMALS), weights)


def _product_or_zero(left: Column, right: Column) -> Column:
    return zeroifnull(left * right)

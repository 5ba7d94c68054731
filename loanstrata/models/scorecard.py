"""A generalised linear model (GLM) represented as a credit scorecard: tables of terms and weights.

Spark ML fits the numeric terms. Each categorical feature's weights are computed in one aggregation and kept in a
lookup table that is joined at scoring time, so cardinality is unlimited. The saved model is readable by auditors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from loanstrata.functions.numbers import or_zero
from loanstrata.operators.frames import create_literal_df
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.sources.outputs import read_table, replace_tables
from loanstrata.sources.workspace import materialize_as_parquet

# Supported GLM families: binary labels with a logit link, and counts with a log link.
BINOMIAL, POISSON = "binomial", "poisson"

_CLIP_DEVIATIONS = 4.0
_MAX_LINK = 20.0
# Floating-point sums vary slightly between runs. Rounding the fitted parameters makes training reproducible.
_DIGITS = 8
# Hold out one in N examples for validation; extra features must improve its error by this many standard errors.
_VALIDATION_EVERY, _LEAST_GAIN = 3, 2.0

_SCHEMA = "family STRING, intercept DOUBLE, text_features ARRAY<STRING>, terms ARRAY<STRUCT<{}>>".format(
    "feature STRING, center DOUBLE, spread DOUBLE, weight DOUBLE"
)


@dataclass(frozen=True)
class Term:
    """A numeric feature's scaling and weight, in points per standard deviation."""

    feature: str
    center: float
    spread: float
    weight: float

    def points(self) -> Column:
        """Return the term's contribution to the score. Nulls contribute zero and outliers are clipped."""
        z_score = (
            f"coalesce((`{self.feature}` - {self.center!r}D) / {self.spread!r}D, 0)"
        )
        return expr(
            f"{self.weight!r}D * greatest(least({z_score}, {_CLIP_DEVIATIONS}), -{_CLIP_DEVIATIONS})"
        )


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. ``levels`` maps each categorical feature to a lookup table of values and their ``weight``."""

    family: str
    intercept: float
    terms: tuple[Term, ...] = ()
    levels: Mapping[str, DataFrame] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the expected label as a finite, non-null ``prediction``. Null or unseen categories contribute zero."""
        points = sum(
            (term.points() for term in self.terms),
            col("_level_points") + self.intercept,
        )
        linear_predictor = greatest(least(points, lit(_MAX_LINK)), lit(-_MAX_LINK))
        prediction = (
            1 / (1 + exp(-linear_predictor))
            if self.family == BINOMIAL
            else exp(linear_predictor)
        )
        return (
            _add_level_points(df, self.levels)
            .withColumn("prediction", prediction)
            .drop("_level_points")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        params = {
            "family": self.family,
            "intercept": self.intercept,
            "text_features": list(self.levels),
        }
        tables = {
            "terms": create_literal_df(
                spark, [params | {"terms": list(map(asdict, self.terms))}], _SCHEMA
            )
        }
        tables |= {f"levels_{name}": weights for name, weights in self.levels.items()}
        replace_tables(spark, tables, f"{model_dir}/scorecard")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorecard:
        params = read_table(spark, f"{model_dir}/scorecard", "terms", _SCHEMA).first()
        levels = {
            name: read_table(spark, f"{model_dir}/scorecard", f"levels_{name}")
            for name in params.text_features
        }
        return cls(
            params.family,
            params.intercept,
            tuple(Term(*term) for term in params.terms),
            levels,
        )


def _add_level_points(df: DataFrame, levels: Mapping[str, DataFrame]) -> DataFrame:
    scored = df.withColumn("_level_points", lit(0.0))
    for name, weights in levels.items():
        scored = lookup_join(
            scored,
            weights.toDF(name, "_weight"),
            HotKeys(df, name),
            struct("*"),
            "left",
        )
        scored = scored.withColumn(
            "_level_points", col("_level_points") + or_zero("_weight")
        ).drop("_weight")
    return scored


def fit_scorecard(
    examples: DataFrame,
    label: str,
    family: str,
    effects: Mapping[str, float],
    start: Scorecard | None = None,
) -> Scorecard:
    """Fit a scorecard to labelled examples. Scans ``examples`` several times.

    ``effects`` maps each feature to the standard deviation of a normal prior on its weights. The prior
    shrinks weak features and rare categories towards zero on small samples and has little effect on
    large ones. If the label is constant, the model predicts that value.
    Categorical weights from ``start`` are reused unchanged.
    """
    examples = examples.withColumn("_label", col(label).cast("double"))
    categorical = [name for name in effects if dict(examples.dtypes)[name] == "string"]
    numeric = [name for name in effects if name not in categorical]
    moments = [
        array(*(F.round(f(n), _DIGITS) for f in (avg, stddev_pop))).alias(n)
        for n in [*numeric, "_label"]
    ]
    summary = examples.agg(count("*").alias("_rows"), *moments).first()

    label_mean, label_stddev = summary["_label"]
    model = start or Scorecard(family, _link(family, label_mean))
    if not label_stddev:
        return model
    variance = label_mean * (1 - label_mean) if family == BINOMIAL else label_mean
    dispersion = label_stddev**2 / variance
    priors = [
        Term(name, *summary[name], effects[name])
        for name in numeric
        if summary[name][1]
    ]

    # The solver normalises its loss by the total working weight, roughly the row count times the model variance.
    reg_param = dispersion / (summary["_rows"] * variance)
    model = _fit_terms(model, examples, priors, reg_param)
    for name in categorical:
        model = _fit_levels(model, examples, name, dispersion / effects[name] ** 2)
    return _fit_terms(model, examples, priors, reg_param) if categorical else model


def _fit_terms(
    model: Scorecard, examples: DataFrame, priors: list[Term], reg_param: float
) -> Scorecard:
    """Fit the intercept and numeric terms with levels fixed. Scaling by the priors lets terms share one L2 penalty."""
    if not priors:
        return model
    feature_cols = [f"_x{index}" for index in range(len(priors))]
    scaled = [term.points().alias(name) for term, name in zip(priors, feature_cols)]
    scaled = _add_level_points(examples, model.levels).select(
        "_label", "_level_points", *scaled
    )
    estimator = GeneralizedLinearRegression(
        labelCol="_label",
        offsetCol="_level_points",
        family=model.family,
        regParam=reg_param,
        tol=1e-4,
    )
    fitted = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(scaled)
    )
    weights = [
        round(term.weight * float(coef), _DIGITS)
        for term, coef in zip(priors, fitted.coefficients)
    ]
    terms = tuple(replace(term, weight=weight) for term, weight in zip(priors, weights))
    return replace(model, intercept=round(fitted.intercept, _DIGITS), terms=terms)


def _fit_levels(
    model: Scorecard, examples: DataFrame, feature: str, prior_weight: float
) -> Scorecard:
    """Fit a weight for each level of a categorical feature from the current model's residuals."""
    observed = F.sum("_label")
    expected = F.sum("prediction")
    if model.family == BINOMIAL:
        weight = (observed - expected) / (
            F.sum(col("prediction") * (1 - col("prediction"))) + prior_weight
        )
    else:
        weight = ln((observed + prior_weight) / (expected + prior_weight))
    by_level = model.score(examples).filter(isnotnull(feature)).groupBy(feature)
    weights = materialize_as_parquet(
        by_level.agg(F.round(weight, _DIGITS).alias("weight"))
    )
    return replace(model, levels={**model.levels, feature: weights})


def _fit_group_means(examples: DataFrame, label: str, group: str) -> Scorecard:
    """Fit a scorecard that predicts each group's mean count, or the global mean for null or unseen groups."""
    intercept = _link(POISSON, examples.agg(avg(label)).first()[0])
    weight = ln(greatest(avg(label), exp(lit(-_MAX_LINK)))) - intercept
    weights = (
        examples.filter(isnotnull(group)).groupBy(group).agg(weight.alias("weight"))
    )
    return Scorecard(
        POISSON, intercept, levels={group: materialize_as_parquet(weights)}
    )


def fit_beyond_means(
    examples: DataFrame, label: str, group: str, effects: Mapping[str, float]
) -> Scorecard:
    """Fit a count model from ``group`` means, adding the other features only if they significantly reduce error.

    Both candidates are trained on two thirds of the examples and compared by squared error on the remaining third.
    """
    other_effects = {name: effect for name, effect in effects.items() if name != group}
    is_validation = pmod(xxhash64(*examples.columns), lit(_VALIDATION_EVERY)) == 0
    train_df = examples.filter(~is_validation)
    baseline = _fit_group_means(train_df, label, group)
    candidate = fit_scorecard(train_df, label, POISSON, other_effects, baseline)

    scored = candidate.score(
        baseline.score(examples.filter(is_validation)).withColumnRenamed(
            "prediction", "_mean"
        )
    )
    gain = (col(label) - col("_mean")) ** 2 - (col(label) - col("prediction")) ** 2
    is_significant = scored.agg(
        avg(gain) * sqrt(count("*")) > _LEAST_GAIN * stddev_pop(gain)
    ).first()[0]
    final_baseline = _fit_group_means(examples, label, group)
    return (
        fit_scorecard(examples, label, POISSON, other_effects, final_baseline)
        if is_significant
        else final_baseline
    )


def _link(family: str, mean: float | None) -> float:
    if mean is None:
        return 0.0
    epsilon = math.exp(-_MAX_LINK)
    return math.log(max(mean, epsilon)) - (
        math.log(max(1 - mean, epsilon)) if family == BINOMIAL else 0.0
    )

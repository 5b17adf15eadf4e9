"""A multiplicative credibility model, as used in insurance risk rating.

A prediction is the global mean times one multiplier per factor, such as service, hour or operator.
A level's multiplier is its observed-to-expected ratio, shrunk towards 1 to account for sampling
noise. The between-level variance of each factor is estimated from the data, so a factor with no
signal does not affect the prediction.

Fitting a stage of factors takes one aggregation over the training data. The fitted multipliers stay
in DataFrames, so high-cardinality factors such as customer ID are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from starmart.functions.measures import clamp
from starmart.operators.frames import stack
from starmart.sources.scratch import materialize

# Multipliers are clamped to [1 / MAX_MULTIPLIER, MAX_MULTIPLIER] to limit extreme levels.
MAX_MULTIPLIER = 20.0


@dataclass(frozen=True)
class CredibilityModel:
    """A global ``mean`` and a lookup table of ``level`` and ``multiplier`` for each factor."""

    mean: float
    multipliers: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        stages: Sequence[Sequence[str]],
        default: float,
    ) -> "CredibilityModel":
        """Fit a model that predicts ``target_col``.

        Args:
            stages: The factor columns, grouped by stage. Each stage fits the residuals of the
                previous stages, so only independent factors should share a stage.
            default: The prediction to use if the training data is empty.
        """
        (mean,) = train_df.agg(avg(target_col)).first()
        model = cls(default if mean is None else mean, {})
        for factors in stages:
            stage_multipliers = _fit_stage(model.predict(train_df), target_col, factors)
            model = cls(model.mean, {**model.multipliers, **stage_multipliers})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Levels not seen in training get a multiplier of 1."""
        df = df.withColumn("prediction", lit(self.mean))
        for factor, lookup_df in self.multipliers.items():
            df = (
                df.join(lookup_df, col(factor).cast("string") == col("level"), "left")
                .withColumn(
                    "prediction", col("prediction") * coalesce("multiplier", lit(1))
                )
                .drop(*lookup_df.columns)
            )
        return df


def _fit_stage(
    df: DataFrame, target_col: str, factors: Sequence[str]
) -> dict[str, DataFrame]:
    level_cols = {name: [col(name).cast("string").alias("level")] for name in factors}
    error = col(target_col) - col("prediction")
    metrics = {
        "excess": error,
        "expected": col("prediction"),
        "squared_error": error * error,
    }
    grouped_df = df.groupBy(*factors).agg(
        *(F.sum(v).alias(name) for name, v in metrics.items())
    )
    level_stats_df = materialize(
        grouped_df.select(stack("factor", level_cols), *metrics)
        .groupBy("factor", "level")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter(col("expected") > 0),
        "evidence",
    )
    prior_weights = _prior_weights(level_stats_df)

    def compute_multipliers(factor: str) -> DataFrame:
        shrunk_ratio = 1 + col("excess") / (col("expected") + prior_weights[factor])
        multiplier = clamp(shrunk_ratio, 1 / MAX_MULTIPLIER, MAX_MULTIPLIER)
        factor_stats_df = level_stats_df.filter(col("factor") == factor)
        return factor_stats_df.select("level", multiplier.alias("multiplier"))

    return {
        factor: compute_multipliers(factor)
        for factor in factors
        if factor in prior_weights
    }


def _prior_weights(level_stats_df: DataFrame) -> dict[str, float]:
    """Estimate, per factor with signal, the expected total that gives a level 50% credibility.

    A level's summed residual (``excess``) has sampling variance ``noise * expected``. Any remaining
    variance is attributed to the true multipliers (method of moments).
    """
    expected = col("expected")
    noise = F.sum("squared_error") / F.sum(expected)
    between_var = (F.sum(col("excess") ** 2 / expected) - noise * count("*")) / F.sum(
        expected
    )
    moments_df = level_stats_df.groupBy("factor").agg(
        noise.alias("noise"), between_var.alias("spread")
    )
    return {
        row.factor: row.noise / row.spread
        for row in moments_df.collect()
        if row.spread > 1e-9
    }

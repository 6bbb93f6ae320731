"""A regression with a linear part and an effect for each value of some grouping columns.

Grouping columns such as the user have far too many values for one-hot features. Their effects
stay tables: each is learned with one aggregation and applied with one join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import materialize, materialized

RIDGE_PENALTY = 1e-4


def assemble_features(
    rows: DataFrame, features: Sequence[str], *keep: str
) -> DataFrame:
    """The ``keep`` columns and a ``features`` vector of SQL expressions, as MLlib wants them."""
    columns = {
        f"feature_{index}": f"double({value})" for index, value in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(rows.select(*keep, *named(**columns))).select(
        *keep, "features"
    )


def linear_model_sql(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    """A fitted linear model as a SQL expression, so that scoring stays in generated code."""
    terms = (
        f"{float(w)!r}D * double({x})" for w, x in zip(weights, features, strict=True)
    )
    return " + ".join([f"{float(intercept)!r}D", *terms])


@dataclass(frozen=True)
class EffectsModel:
    """A linear formula, plus a table of effects for each grouping."""

    formula: str
    effects: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        groupings: Mapping[tuple[str, ...], float],
        largest_residual: float,
    ) -> "EffectsModel | None":
        """Fit the ``label`` column, first the features and then each grouping; ``None`` if empty.

        A group's effect is the mean of what is still unexplained, pulled towards 0 as if the group
        had the given number of extra rows. No row counts for more than ``largest_residual``, so a
        mistyped value cannot carry its group away.
        """
        residual = f"greatest(-{largest_residual}, least(label - prediction, {largest_residual}))"
        with materialized(examples) as training:
            if training.isEmpty():
                return None
            regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            fitted = regression.fit(assemble_features(training, features, "label"))
            model = cls(
                linear_model_sql(fitted.intercept, fitted.coefficients, features)
            )
            for columns, prior_rows in groupings.items():
                effects = (
                    model.predict(training)
                    .groupBy(F.xxhash64(*columns).alias("_group"))
                    .agg(*named(_effect=f"sum({residual}) / (count(*) + {prior_rows})"))
                )
                model = replace(
                    model, effects=(*model.effects, (columns, materialize(effects)))
                )
        return model

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``. A group that was not seen in training has no effect."""
        scored = rows.withColumn("prediction", F.expr(self.formula))
        for columns, effects in self.effects:
            group = F.xxhash64(*columns).alias("_group")
            scored = skew_join(
                scored.select("*", group), effects, ["_group"], like=rows.select(group)
            )
            scored = scored.withColumn(
                "prediction", F.expr("prediction + nvl(_effect, 0)")
            )
            scored = scored.drop("_group", "_effect")
        return scored

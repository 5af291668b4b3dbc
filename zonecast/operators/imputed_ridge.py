"""A Spark ML pipeline for ridge regression with mean imputation and missing-value indicators.

Each feature produces two inputs: its value, imputed with the training mean, and a missing-value indicator.
The pipeline uses only built-in stages, so any Spark application can load and apply it.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import aggregate, array_of
from zonecast.functions.parsing import finite
from zonecast.operators.regression import RegressionTask
from zonecast.operators.ridge import MIN_DEVIATION, PENALTY


def fit_imputed_ridge(
    df: DataFrame, task: RegressionTask, penalty: float = PENALTY
) -> PipelineModel:
    """Fit a pipeline that adds ``y_pred``. All of ``df`` is read several times, so it should be materialized.

    Null, NaN and infinite values count as missing. An entirely missing feature is imputed with 0. Inputs are
    weighted as in :func:`~zonecast.operators.ridge.fit_ridge`, so constant inputs are dropped.
    """
    finite_exprs = {name: finite(f"double({name})") for name in task.features}
    n, label_stddev, counts, variances = aggregate(
        df,
        [],
        n="count(*)",
        label_deviation=f"stddev_pop({task.label})",
        counts=array_of(f"count({expr})" for expr in finite_exprs.values()),
        variances=array_of(
            f"coalesce(var_pop({expr}), 0)" for expr in finite_exprs.values()
        ),
    ).first()
    if not n:
        raise DataQualityError("there are no rows to fit a model on")

    select_exprs, stddevs = [], {}
    for (name, expr), count, variance in zip(
        finite_exprs.items(), counts, variances, strict=True
    ):
        select_exprs += [
            f"{expr if count else f'coalesce({expr}, 0D)'} AS {name}_known"
        ]
        select_exprs += [f"double({expr} IS NULL) AS {name}_missing"]
        stddevs[f"{name}_filled"] = math.sqrt(variance * count / n)
        stddevs[f"{name}_missing"] = math.sqrt(count * (n - count)) / n
    # The regression needs at least one input. A constant indicator scales to zero, giving an intercept-only model.
    input_cols = [
        name for name, stddev in stddevs.items() if stddev >= MIN_DEVIATION
    ] or list(stddevs)[-1:]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        Imputer(
            inputCols=[f"{name}_known" for name in finite_exprs],
            outputCols=[f"{name}_filled" for name in finite_exprs],
        ),
        VectorAssembler(inputCols=input_cols, outputCol="inputs"),
        StandardScaler(withMean=True, inputCol="inputs", outputCol="features"),
        # Spark regularises the mean squared error, not the sum, and scales by the label's standard deviation.
        LinearRegression(
            labelCol=task.label,
            predictionCol="y_pred",
            solver="normal",
            regParam=penalty * label_stddev / n,
        ),
    ]
    return Pipeline(stages=stages).fit(df.select(*task.columns))


def feature_effects(model: PipelineModel) -> dict[str, dict[str, float]]:
    """Return each feature's imputed ``fill_value`` and its unscaled ``per_unit`` and ``if_missing`` coefficients."""
    _, imputer, assembler, scaler, regression = model.stages
    terms = zip(
        assembler.getInputCols(), regression.coefficients, scaler.std, strict=True
    )
    slopes = {name: float(weight / stddev) for name, weight, stddev in terms if stddev}
    fill_values = {
        name.removesuffix("_known"): value
        for name, value in imputer.surrogateDF.first().asDict().items()
    }
    return {
        name: {
            "fill_value": value,
            "per_unit": slopes.get(f"{name}_filled", 0.0),
            "if_missing": slopes.get(f"{name}_missing", 0.0),
        }
        for name, value in fill_values.items()
    }

"""Tests for the Spark ML ridge pipeline with imputation and missing-value indicators, against a NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.helpers import frame, fit_reference_ridge, collect_tuples
from zonecast.errors import DataQualityError
from zonecast.operators.imputed_ridge import feature_effects, fit_imputed_ridge
from zonecast.operators.regression import RegressionTask

TASK = RegressionTask("y", ("patchy", "whole", "never", "constant"))
SCHEMA = (
    "row_no int, y double, constant double, never double, whole double, patchy double"
)


def test_reloaded_model_uses_fill_values_and_weights_fitted_on_training_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "row_no": range(40),
            "patchy": rng.normal(5, 2, 40),
            "whole": rng.normal(0, 100, 40),
        }
    )
    pdf = pdf.assign(y=3 * pdf.patchy + pdf.whole / 10, never=np.nan, constant=7.0)
    pdf.loc[::4, "patchy"] = [np.nan, np.inf] * 5
    # Make one holdout row differ from the training rows in every feature.
    pdf.loc[33, list(TASK.features)] = [500.0, np.nan, 9.0, np.nan]
    features = pdf[list(TASK.features)].replace(np.inf, np.nan)
    fill_values = features[:30].mean().fillna(0)
    inputs = features.fillna(fill_values).join(
        features.isna().astype(float), rsuffix="_missing"
    )
    predict = fit_reference_ridge(inputs[:30], pdf.y[:30])

    df = frame(spark, SCHEMA, pdf.to_dict("records")).replace(np.nan, None, ["never"])
    fit_imputed_ridge(df.where("row_no < 30"), TASK).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert [
        y for _, y in collect_tuples(model.transform(df), "row_no", "y_pred")
    ] == pytest.approx(predict(inputs))

    unit_vectors = pd.DataFrame(np.eye(len(inputs.columns)), columns=inputs.columns)
    coefficients = dict(
        zip(inputs.columns, predict(unit_vectors) - predict(0 * unit_vectors))
    )
    for name, effects in feature_effects(model).items():
        expected = {
            "fill_value": fill_values[name],
            "per_unit": coefficients[name],
            "if_missing": coefficients[f"{name}_missing"],
        }
        assert effects == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[4.0], [2.0, 6.0]])
def test_predicts_mean_label_when_all_features_are_constant(spark, labels):
    model = fit_imputed_ridge(
        frame(spark, SCHEMA, [(0, y, 7.0, None, 1.0, 1.0) for y in labels]), TASK
    )
    assert collect_tuples(
        model.transform(frame(spark, SCHEMA, [(1, None, None, 3.0, 8.0)])), "y_pred"
    ) == [(pytest.approx(4),)]


def test_empty_training_set_raises(spark):
    with pytest.raises(DataQualityError, match="no rows"):
        fit_imputed_ridge(frame(spark, SCHEMA, []), TASK)

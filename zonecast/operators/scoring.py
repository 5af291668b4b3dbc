"""Batch scoring with saved tree models, one model per series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from zonecast.functions.expressions import project
from zonecast.operators.arrays import to_matrix
from zonecast.operators.series import Series
from zonecast.operators.trees import sum_leaf_values

_MODEL_COLUMNS = {
    "feature_names": "feature_names",
    "base_score": "base_score",
    "trees": "slice(trees, 1, greatest(coalesce(best_iteration + 1, array_size(trees)), 0))",
}


def score(
    df: DataFrame,
    models: DataFrame,
    series: Series,
    keep: Sequence[str],
    complete_only: bool = False,
) -> DataFrame:
    """Score rows that have a model, returning the series key, the ``keep`` columns of either input, and ``y_pred``.

    A prediction is ``base_score`` plus the leaf value of each tree up to and including ``best_iteration``.
    Features are looked up by name. A null feature takes the right branch unless the split is marked
    ``missing_left``. With ``complete_only``, rows with missing features are dropped instead.

    Rows and models are cogrouped, so the trees are never copied onto each row.
    """
    return score_multiple_models(df, {"y_pred": models}, series, keep, complete_only)


def score_multiple_models(
    df: DataFrame,
    model_dfs: Mapping[str, DataFrame],
    series: Series,
    keep: Sequence[str],
    complete_only: bool = False,
) -> DataFrame:
    """Like :func:`score`, but apply several model tables in one pass, keyed by prediction column name.

    A row is scored only if it has a model in every table. Model columns in ``keep`` come from the first table.
    """
    pred_cols = list(model_dfs)
    model_cols = [name for name in keep if name not in df.columns]

    def prefix_model_columns(pred_col: str) -> DataFrame:
        exprs = {key: key for key in series.keys} | {
            f"{pred_col}_{name}": sql for name, sql in _MODEL_COLUMNS.items()
        }
        return project(
            model_dfs[pred_col],
            *(model_cols if pred_col == pred_cols[0] else ()),
            **exprs,
        )

    joined_models = reduce(
        lambda left, right: left.join(right, list(series.keys)),
        map(prefix_model_columns, pred_cols),
    )
    passthrough_cols = [*series.keys, *keep]
    fields = [
        (joined_models if name in model_cols else df).schema[name]
        for name in passthrough_cols
    ]
    schema = StructType(
        [*fields, *(StructField(pred_col, DoubleType()) for pred_col in pred_cols)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_models(batch: pa.Table, model_row: pa.Table) -> pa.Table:
        if not batch.num_rows or not model_row.num_rows:
            return arrow_schema.empty_table()
        models = [
            pa.table({name: model_row[f"{pred_col}_{name}"] for name in _MODEL_COLUMNS})
            for pred_col in pred_cols
        ]
        if complete_only:
            required_features = {
                name for model in models for name in model["feature_names"][0].as_py()
            }
            batch = batch.filter(
                ~np.isnan(to_matrix(batch, list(required_features))).any(axis=0)
            )
        columns = [
            (
                pa.repeat(model_row[name][0], batch.num_rows)
                if name in model_cols
                else batch[name]
            )
            for name in passthrough_cols
        ]
        return pa.table(
            [*columns, *(predictions(batch, model) for model in models)],
            schema=arrow_schema,
        )

    def score_groups(
        input_df: DataFrame,
        models_df: DataFrame,
        group_keys: Sequence[str] = series.keys,
    ) -> DataFrame:
        return (
            input_df.groupBy(*group_keys)
            .cogroup(models_df.groupBy(*group_keys))
            .applyInArrow(apply_models, schema)
        )

    def score_blocks(long_df: DataFrame, models_df: DataFrame) -> DataFrame:
        blocks = series.blocks(long_df)
        group_keys = [*series.keys, "_block"]
        block_ids = project(blocks, **{name: name for name in group_keys}).distinct()
        return score_groups(
            blocks, models_df.join(block_ids, list(series.keys)), group_keys
        )

    return series.by_length(
        lambda *dfs: score_groups(*map(series.spread, dfs)),
        score_blocks,
        df,
        joined_models,
    )


def predictions(table: pa.Table, model: pa.Table) -> pa.Array:
    """Return a prediction for each row of ``table`` using the single-row ``model`` table."""
    features = to_matrix(table, model["feature_names"][0].as_py())
    return pa.array(
        model["base_score"][0].as_py()
        + sum_leaf_values(model["trees"][0].values, features)
    )

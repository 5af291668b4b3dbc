"""Convert tree models between XGBoost's published JSON format and the ``saved_models`` table schema.

Both conversions run as SQL over one row per model, so any number of models can be converted in parallel.

XGBoost rounds features to single precision before comparing them. Each threshold is therefore imported
as the smallest double that rounds to it, so that every value takes the same branch as in XGBoost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.clock import format_iso_timestamp
from zonecast.functions.expressions import (
    derive,
    prevent_inlining,
    project,
    struct_of,
    text,
)
from zonecast.functions.parsing import finite, parse_number

# XGBoost objectives whose prediction is the untransformed sum of the base score and leaf values.
ADDITIVE_OBJECTIVES = (
    "reg:absoluteerror",
    "reg:linear",
    "reg:pseudohubererror",
    "reg:quantileerror",
    "reg:squarederror",
)
_EXPORT_VERSION = "array(2, 0, 0)"
_NO_CHILD, _NO_PARENT = -1, 2**31 - 1

# A tree's parallel node arrays. Older files encode ``default_left`` as true/false, newer ones as 1/0.
_NODE_ARRAY_TYPES = {
    "left_children": "int",
    "right_children": "int",
    "split_indices": "bigint",
    "split_conditions": "float",
    "default_left": "string",
    "loss_changes": "double",
}
_TREE_SCHEMA = ", ".join(
    f"{name}: array<{dtype}>"
    for name, dtype in {**_NODE_ARRAY_TYPES, "split_type": "int"}.items()
)
_DOCUMENT_SCHEMA = f"""_corrupt_record string, learner struct<
    attributes: map<string, string>,
    feature_names: array<string>,
    learner_model_param: struct<base_score: string, num_class: string, num_target: string>,
    objective: struct<name: string>,
    gradient_booster: struct<
        name: string,
        model: struct<gbtree_model_param: struct<num_parallel_tree: string>, trees: array<struct<{_TREE_SCHEMA}>>>>>"""


def parse_boosters(files: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with feature_names, base_score, best_iteration, trees and free-form ``attributes``.

    Split nodes have an extra ``missing_left`` field, the learned default direction for missing values.
    Models whose predictions cannot be reproduced get null trees and a rejection ``reason``.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    parsed = project(
        files,
        *passthrough_cols,
        parsed=prevent_inlining(f"from_json(body, {text(_DOCUMENT_SCHEMA)})"),
    )
    flattened = project(
        parsed,
        *passthrough_cols,
        "parsed.learner.*",
        unreadable="parsed._corrupt_record IS NOT NULL",
        stored="parsed.learner.gradient_booster.model.trees",
        # Newer files store the base score as a single-element list.
        base="btrim(parsed.learner.learner_model_param.base_score, '[]')",
    )
    output_counts = ", ".join(
        f"try_cast(learner_model_param.{name} AS INT)"
        for name in ("num_class", "num_target")
    )
    validated = derive(
        flattened,
        reason=f"""CASE
            WHEN unreadable OR gradient_booster IS NULL THEN 'no_booster_json'
            WHEN NOT gradient_booster.name <=> 'gbtree' THEN 'other_booster'
            WHEN objective.name IN ({", ".join(map(text, ADDITIVE_OBJECTIVES))}) THEN CASE
                WHEN greatest({output_counts}) > 1 THEN 'several_outputs'
                WHEN coalesce(array_size(feature_names), 0) = 0 THEN 'no_feature_list'
                WHEN {parse_number("base")} IS NULL THEN 'no_base_score'
                WHEN exists(stored, t -> array_max(t.split_type) > 0) THEN 'categorical_splits'
                WHEN NOT forall(stored, t -> {_is_valid_tree("t")}) <=> true THEN 'broken_trees' END
            ELSE 'other_objective' END""",
    )
    trees_per_round = "coalesce(try_cast(gradient_booster.model.gbtree_model_param.num_parallel_tree AS INT), 1)"
    return project(
        validated,
        *passthrough_cols,
        "attributes",
        "feature_names",
        "reason",
        base_score=f"double(float({parse_number('base')}))",
        best_iteration=f"try_cast((try_cast(attributes.best_iteration AS INT) + 1L) * {trees_per_round} - 1 AS INT)",
        trees=f"IF(reason IS NULL, transform(stored, t -> transform({_zip_node_arrays('t')}, n -> {_parse_node('n')})), NULL)",
    )


def build_booster_documents(models: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the XGBoost JSON fields ``learner`` and ``version`` for each saved model.

    Models must have a feature list. Trees after the best iteration are dropped, and the model's id, zone,
    target and save time are stored as attributes. Saved models do not record per-node row counts, so
    the export supports predictions and gains, but not cover-based statistics.
    """
    has_missing_left = (
        "missing_left" in models.schema["trees"].dataType.elementType.elementType.names
    )
    # Renumber the nodes, since XGBoost readers expect each right child to directly follow its left sibling.
    child_pairs = "transform(filter(t, n -> n.feature_index IS NOT NULL), n -> array(n.left_child, n.right_child))"
    tree_with_order = struct_of(
        nodes="t", places=f"array_prepend(flatten({child_pairs}), 0)"
    )
    renumbered = struct_of(
        nodes="transform(t.places, p -> t.nodes[p])",
        lefts="transform(t.places, p -> coalesce(int(array_position(t.places, t.nodes[p].left_child)), 0) - 1)",
    )
    active_trees = (
        "slice(trees, 1, greatest(coalesce(best_iteration + 1, array_size(trees)), 0))"
    )
    reordered = derive(
        models,
        trees=prevent_inlining(
            f"transform(transform({active_trees}, t -> {tree_with_order}), t -> {renumbered})"
        ),
    )
    ensemble = struct_of(
        gbtree_model_param=struct_of(
            num_parallel_tree="'1'", num_trees="string(array_size(trees))"
        ),
        iteration_indptr="sequence(0, array_size(trees))",
        tree_info="array_repeat(0, array_size(trees))",
        trees=f"transform(trees, (t, tree_no) -> {_serialize_tree('n.missing_left' if has_missing_left else 'false')})",
    )
    learner = struct_of(
        attributes=struct_of(
            "zone_id",
            "target_name",
            model_id="string(model_id)",
            saved_at=format_iso_timestamp("saved_at"),
        ),
        feature_names="feature_names",
        feature_types="array_repeat('float', array_size(feature_names))",
        gradient_booster=struct_of(model=ensemble, name="'gbtree'"),
        learner_model_param=struct_of(
            base_score="string(float(base_score))",
            num_class="'0'",
            num_feature="string(array_size(feature_names))",
            num_target="'1'",
        ),
        objective=struct_of(
            name="'reg:squarederror'", reg_loss_param=struct_of(scale_pos_weight="'1'")
        ),
    )
    return project(
        reordered, *passthrough_cols, learner=learner, version=_EXPORT_VERSION
    )


def float_rounding_lower_bound(float_expr: str) -> str:
    """Build SQL for the smallest double that rounds to the given float.

    This is the midpoint between it and the previous float, or the next double up if the midpoint rounds down.
    """

    def ulp_step(value: str, fraction_bits: int, min_step: float) -> str:
        # Between 5/8 and 5/4 of the gap to the adjacent representable value, so adding it rounds to that value.
        return (
            f"greatest(abs({value}) * {0.625 * 2.0**-fraction_bits!r}D, {min_step!r}D)"
        )

    value = f"double({float_expr})"
    midpoint = (
        f"(({value} + double(float({value} - {ulp_step(value, 23, 2.0**-149)}))) / 2)"
    )
    return f"IF(float({midpoint}) = {float_expr}, {midpoint}, {midpoint} + {ulp_step(midpoint, 52, 0.0)})"


def _zip_node_arrays(tree: str) -> str:
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _NODE_ARRAY_TYPES.items())
    return f"CAST(arrays_zip({', '.join(f'{tree}.{name}' for name in _NODE_ARRAY_TYPES)}) AS array<struct<{fields}>>)"


def _is_valid_tree(tree: str) -> str:
    """Build a SQL predicate that checks whether a tree is well formed.

    Every path from the root ends in a leaf as long as child indices are unique and exclude the root.
    """
    last_index = f"array_size({tree}.left_children) - 1"
    children = f"array_remove(concat({tree}.left_children, {tree}.right_children), {_NO_CHILD})"
    is_valid_node = f"""{finite("n.split_conditions")} IS NOT NULL AND (n.left_children = {_NO_CHILD}
        OR n.left_children BETWEEN 1 AND {last_index} AND n.right_children BETWEEN 1 AND {last_index}
        AND n.split_indices >= 0 AND n.split_indices < array_size(feature_names) AND n.default_left IS NOT NULL)"""
    return f"{last_index} >= 0 AND forall({_zip_node_arrays(tree)}, n -> {is_valid_node}) AND array_distinct({children}) = {children}"


def _parse_node(node: str) -> str:
    is_leaf = f"{node}.left_children = {_NO_CHILD}"
    split_fields = {
        "feature_index": f"int({node}.split_indices)",
        "threshold": float_rounding_lower_bound(f"{node}.split_conditions"),
        "left_child": f"{node}.left_children",
        "right_child": f"{node}.right_children",
        "gain": f"{node}.loss_changes",
    }
    return struct_of(
        **{name: f"IF({is_leaf}, NULL, {sql})" for name, sql in split_fields.items()},
        leaf_value=f"IF({is_leaf}, double({node}.split_conditions), NULL)",
        missing_left=f"{node}.default_left IN ('1', 'true') AND NOT {is_leaf}",
    )


def _serialize_tree(missing_left: str) -> str:
    def map_nodes(sql: str) -> str:
        return f"transform(t.nodes, n -> {sql})"

    categorical_fields = (
        "categories",
        "categories_nodes",
        "categories_segments",
        "categories_sizes",
    )
    return struct_of(
        base_weights=map_nodes("float(coalesce(n.leaf_value, 0))"),
        **dict.fromkeys(categorical_fields, "CAST(array() AS array<int>)"),
        default_left=map_nodes(f"int({missing_left} <=> true)"),
        id="tree_no",
        left_children="t.lefts",
        loss_changes=map_nodes(f"float(coalesce({finite('n.gain')}, 0))"),
        parents=f"transform(t.lefts, (_, i) -> IF(i = 0, {_NO_PARENT}, array_position(t.lefts, i - 1 + i % 2) - 1))",
        right_children=f"transform(t.lefts, child -> IF(child = {_NO_CHILD}, child, child + 1))",
        split_conditions=map_nodes(
            "float(IF(n.feature_index IS NULL, n.leaf_value, n.threshold))"
        ),
        split_indices=map_nodes("coalesce(n.feature_index, 0)"),
        split_type=map_nodes("0"),
        sum_hessian=map_nodes("0F"),
        tree_param=struct_of(
            num_deleted="'0'",
            num_feature="string(array_size(feature_names))",
            num_nodes="string(array_size(t.nodes))",
            size_leaf_vector="'1'",
        ),
    )

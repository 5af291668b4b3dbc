"""Test XGBoost JSON import and export against a reference implementation. All models are synthetic."""

import json
import math

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    utc_time,
    frame,
    records,
    collect_tuples,
    write_tables,
)
from tests.samples import history, model, make_stump
from zonecast import cli
from zonecast.errors import MissingInputError
from zonecast.jobs import boosters
from zonecast.operators.scoring import score
from zonecast.operators.series import Series
from zonecast.queries.diagnostics import model_exchange_audit
from zonecast.sources.booster_json import float_rounding_lower_bound

FEATURES = ["temp_c", "price_per_mwh"]
SPLIT_THRESHOLDS = [-2.0, -0.1, 0.0, 0.5, 35.12]
ROWS = "zone_id string, ts timestamp, temp_c double, price_per_mwh double"


def random_tree(rng, depth=3):
    num_splits, num_leaves = 2**depth - 1, 2**depth
    return {
        "left_children": [2 * node + 1 for node in range(num_splits)]
        + [-1] * num_leaves,
        "right_children": [2 * node + 2 for node in range(num_splits)]
        + [-1] * num_leaves,
        "split_indices": rng.integers(2, size=num_splits).tolist() + [0] * num_leaves,
        "split_conditions": rng.choice(SPLIT_THRESHOLDS, num_splits).tolist()
        + rng.normal(size=num_leaves).round(5).tolist(),
        "default_left": rng.integers(2, size=num_splits + num_leaves).tolist(),
        "loss_changes": [1.5] * num_splits + [0.0] * num_leaves,
    }


def document(trees, booster="gbtree", per_round=1, **overrides):
    forest = {
        "gbtree_model_param": {"num_parallel_tree": str(per_round)},
        "trees": trees,
    }
    learner = {
        "attributes": {},
        "feature_names": FEATURES,
        "gradient_booster": {"name": booster, "model": forest},
        "learner_model_param": {
            "base_score": "4.01E1",
            "num_class": "0",
            "num_target": "1",
        },
        "objective": {"name": "reg:squarederror"},
    }
    return {"learner": learner | overrides, "version": [2, 1, 0]}


def reference_prediction(booster_doc, row):
    learner = booster_doc["learner"]
    forest = learner["gradient_booster"]["model"]
    best_iteration = learner["attributes"].get("best_iteration")
    tree_limit = best_iteration and (int(best_iteration) + 1) * int(
        forest["gbtree_model_param"]["num_parallel_tree"]
    )
    total = float(np.float32(learner["learner_model_param"]["base_score"].strip("[]")))
    for tree in forest["trees"][:tree_limit]:
        node = 0
        while tree["left_children"][node] != -1:
            value = row[learner["feature_names"][tree["split_indices"][node]]]
            threshold = tree["split_conditions"][node]
            goes_left = (
                tree["default_left"][node]
                if value is None
                else np.float32(value) < np.float32(threshold)
            )
            node = tree["left_children"][node] + (not goes_left)
        total += float(np.float32(tree["split_conditions"][node]))
    return total


def write_booster_files(folder, booster_docs):
    for name, booster_doc in booster_docs.items():
        file = folder / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            booster_doc
            if isinstance(booster_doc, str)
            else json.dumps(booster_doc, indent=1)
        )
    return folder


def read_booster_files(folder):
    booster_docs = [json.loads(file.read_text()) for file in folder.glob("*/*.json")]
    return {doc["learner"]["attributes"]["zone_id"]: doc for doc in booster_docs}


def make_boundary_rows(zone_id):
    """Build rows with null feature values and values at and around every split threshold."""
    values = [
        None,
        *(
            threshold + offset
            for threshold in SPLIT_THRESHOLDS
            for offset in (-1e-4, -1e-10, 0, 1e-10)
        ),
    ]
    pairs = [
        dict(zip(FEATURES, (first, second))) for first in values for second in values
    ]
    return [
        {"zone_id": zone_id, "ts": utc_time("2025-01-01", hour), **pair}
        for hour, pair in enumerate(pairs)
    ]


def test_lower_bound_is_smallest_double_that_rounds_to_threshold(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(2**32, size=20_000, dtype=np.uint32)
        .view(np.float32)
    )
    powers = np.float32(2.0 ** np.arange(-149, 127))
    boundaries = np.concatenate(
        [
            powers,
            np.nextafter(powers, np.float32(0)),
            np.nextafter(powers, np.float32("inf")),
        ]
    )
    float32_values = np.concatenate(
        [random_floats[np.isfinite(random_floats)], boundaries, -boundaries]
    )
    bounds_df = frame(spark, "cut float", zip(float32_values.tolist())).selectExpr(
        "cut", f"{float_rounding_lower_bound('cut')} AS least"
    )
    thresholds, lower_bounds = (
        column.to_numpy() for column in bounds_df.toArrow().columns
    )
    assert (lower_bounds.astype(np.float32) == thresholds).all() and (
        np.nextafter(lower_bounds, -np.inf).astype(np.float32) < thresholds
    ).all()


def test_import_and_export_preserve_predictions(spark, workspace, tmp_path):
    rng = np.random.default_rng(1)
    trees = [random_tree(rng, depth) for depth in (3, 0, 4, 1, 3, 2)]
    legacy_trees = [
        tree | {"default_left": list(map(bool, tree["default_left"]))} for tree in trees
    ]
    booster_docs = {
        "plain": document(trees),
        "older": document(legacy_trees, attributes={"best_iteration": "2"}),
        "forest": document(trees, per_round=2, attributes={"best_iteration": "1"}),
        "bare": document([], learner_model_param={"base_score": "[1.25E2]"}),
    }
    boosters.import_boosters(
        workspace,
        write_booster_files(
            tmp_path / "in", {f"{zone}/m": booster_docs[zone] for zone in booster_docs}
        ),
    )
    models_df = boosters.load_imported_models(workspace)
    rows = [row for zone in booster_docs for row in make_boundary_rows(zone)]
    expected = [
        row | {"y_pred": reference_prediction(booster_docs[row["zone_id"]], row)}
        for row in rows
    ]
    assert_rows_equal(
        score(frame(spark, ROWS, rows), models_df, Series(), ["ts", *FEATURES]),
        expected,
    )

    boosters.export_boosters(workspace, models_df, tmp_path / "out")
    exported_docs = read_booster_files(tmp_path / "out")
    assert [
        row | {"y_pred": reference_prediction(exported_docs[row["zone_id"]], row)}
        for row in rows
    ] == expected


def test_import_rejects_invalid_or_unsupported_files_with_reason(workspace, tmp_path):
    tree = random_tree(np.random.default_rng(2), 2)
    cases_by_reason = {
        "no_booster_json": ["", "[1]", "{}", json.dumps(document([tree]))[:-30]],
        "other_booster": [document([tree], "dart")],
        "other_objective": [
            document([tree], objective=objective)
            for objective in ({"name": "count:poisson"}, None)
        ],
        "several_outputs": [
            document([tree], learner_model_param={"base_score": "1", "num_target": "2"})
        ],
        "no_feature_list": [
            document([tree], feature_names=names) for names in ([], None)
        ],
        "no_base_score": [document([tree], learner_model_param={"base_score": "NaN"})],
        "categorical_splits": [document([tree | {"split_type": [1] + [0] * 6}])],
        "unknown_features": [document([tree], feature_names=["temp_c", "hour_sin"])],
        "broken_trees": [
            document(None),
            document([dict.fromkeys(tree, [])]),
            *(
                document([tree | {"left_children": [1, child, 5, -1, -1, -1, -1]}])
                for child in (0, 1, 7, None)
            ),
            document([tree | {"split_indices": [2] * 7}]),
            document([tree | {"split_conditions": [1.0] * 6}]),
            document([tree | {"split_conditions": [math.nan] * 7}]),
        ],
    }
    files = {
        f"{reason}/{n}": doc
        for reason, cases in cases_by_reason.items()
        for n, doc in enumerate(cases)
    }
    folder = write_booster_files(
        tmp_path / "in",
        files | {"no_zone": document([tree]), "sound/0": document([tree])},
    )
    reasons = dict(
        collect_tuples(
            boosters.import_boosters(workspace, folder), "file_name", "reason"
        )
    )
    assert reasons == {
        f"{name}.json": name.split("/")[0] for name in [*files, "no_zone"]
    } | {"sound/0.json": None}
    assert collect_tuples(
        boosters.load_imported_models(workspace), "zone_id", "target_name"
    ) == [("sound", "price_1h")]
    with pytest.raises(MissingInputError):
        boosters.import_boosters(workspace, tmp_path / "absent")


def test_export_writes_latest_models_with_adjacent_sibling_nodes(
    spark, workspace, tmp_path
):
    unordered_tree = [
        {
            "feature_index": 0,
            "threshold": 0.5,
            "left_child": 4,
            "right_child": 2,
            "gain": 3.0,
        },
        *({"leaf_value": value} for value in (1.0, 2.0, 4.0)),
        {
            "feature_index": 1,
            "threshold": -2.0,
            "left_child": 3,
            "right_child": 1,
            "gain": 1.0,
        },
    ]
    zone = 'a/"é\n'
    models = [
        model(
            1,
            zone,
            "price_1h",
            FEATURES,
            [unordered_tree, make_stump(0, 0.0, 9.0, 9.0)],
            best_iteration=0,
            base_score=8.0,
        ),
        model(2, zone, "price_1h", FEATURES, [], saved_at="2025-01-01"),
        model(3, "nameless", "price_1h", None, []),
    ]
    report_df = boosters.export_boosters(
        workspace, frame(spark, "saved_models", models), tmp_path / "out"
    )
    assert dict(collect_tuples(report_df, "model_id", "subfolder")) == {
        1: "model=a____.price_1h.1",
        3: None,
    }

    (exported_doc,) = read_booster_files(tmp_path / "out").values()
    (tree,) = exported_doc["learner"]["gradient_booster"]["model"]["trees"]
    assert (tree["left_children"], tree["right_children"]) == (
        [1, 3, -1, -1, -1],
        [2, 4, -1, -1, -1],
    )
    assert tree["parents"] == [2**31 - 1, 0, 0, 1, 1]
    assert [
        reference_prediction(exported_doc, dict(zip(FEATURES, row)))
        for row in [(0, -3), (0, 0), (1, 0)]
    ] == [12, 9, 10]

    (reimported,) = records(boosters.import_boosters(workspace, tmp_path / "out"))
    assert (reimported["model_id"], reimported["zone_id"], reimported["saved_at"]) == (
        1,
        zone,
        utc_time("2025-12-01"),
    )


def test_cli_imports_single_booster_file_and_forecasts(workspace, tmp_path):
    snapshot_rows = history("north", "2025-10-01", 60)
    booster_doc = document([random_tree(np.random.default_rng(3))])
    tables_dir = write_tables(tmp_path / "tables", hourly_snapshot=snapshot_rows)
    folder = write_booster_files(tmp_path, {"price": booster_doc})
    commands = [
        ["import-boosters", "--path", folder / "price.json", "--zone-id", "north"],
        ["demand-training-frame", "--tables-dir", tables_dir],
        ["price-training-frame"],
        ["price-features"],
        ["forecast-price", "--imported-boosters"],
        [
            "forecast-with",
            "--model-path",
            (workspace.root / boosters.IMPORTED_MODELS_PATH / "price_1h").path,
        ],
    ]
    for command in commands:
        assert (
            cli.main([*map(str, command), "--workspace-dir", workspace.root.path]) == 0
        )

    prices = {ts: price for _, ts, _, _, price, *_ in snapshot_rows}
    by_path_df, by_option_df = (
        version.rows for version in workspace.versions("forecasts/price_1h")
    )
    for forecasts_df in (by_path_df, by_option_df):
        ((ts, forecast),) = collect_tuples(
            forecasts_df, "feature_ts", "yhat_price_per_mwh"
        )
        assert forecast == pytest.approx(
            reference_prediction(
                booster_doc, {"temp_c": 15.0, "price_per_mwh": prices[ts]}
            )
        )


def test_audit_is_empty_without_models(spark, tmp_path):
    assert model_exchange_audit(spark, write_tables(tmp_path / "tables")).isEmpty()

"""Data quality gates that a snapshot must pass before it is used for modelling, and the snapshot manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.functions.clock import add_hours
from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    struct_of,
    text,
)
from zonecast.operators.ranking import top_k_per_group
from zonecast.operators.series import ZONE, Series
from zonecast.operators.windows import lag
from zonecast.plans.history_quality import missing_value_rates
from zonecast.sources.snapshot_csv import COLUMNS, SnapshotFiles

# About two years of hourly rows.
EXPECTED_ROWS = (15_000, 20_000)
MAX_LISTED_ZONES = 20

# Violation predicate for each gate. Null values never count as violations.
_VALUE_RULES = {
    "negative_demand": "demand_mw < 0",
    "zero_demand": "demand_mw = 0",
    "temp_range": "temp_c NOT BETWEEN -60 AND 60",
    "humidity_range": "humidity NOT BETWEEN 0 AND 100",
}
_IRREGULAR_STEP = f"ts != {add_hours('previous_ts', 1)}"
_FILE_KEYS = ["file_name"]
_LINES_PER_CHUNK = 4096


@dataclass(frozen=True)
class _QualityGate:
    name: str
    severity: str
    n_bad: str
    examples: str = "array()"

    @classmethod
    def counted(cls, name: str, severity: str) -> _QualityGate:
        return cls(name, severity, name, f"array(first_{name}.line, last_{name}.line)")

    def sql(self) -> str:
        return struct_of(
            gate=text(self.name),
            severity=text(self.severity),
            n_bad=f"CAST(coalesce({self.n_bad}, 0) AS BIGINT)",
            examples=f"IF({self.n_bad} > 0, array_distinct(array_compact({self.examples})), array())",
        )


def evaluate_file_gates(
    files: SnapshotFiles, expected_rows: tuple[int, int] = EXPECTED_ROWS
) -> DataFrame:
    """Return the violation count and examples per file and gate, and whether the file passed all fatal gates.

    A file with missing columns is evaluated against that gate only.
    """
    min_rows, max_rows = expected_rows
    columns_gate = _QualityGate(
        "missing_columns", "fatal", "array_size(missing_columns)", "array(header)"
    )
    gates = [
        columns_gate,
        _QualityGate.counted("bad_timestamps", "fatal"),
        _QualityGate.counted("duplicate_timestamps", "fatal"),
        _QualityGate.counted("irregular_steps", "fatal"),
        _QualityGate(
            "zone_count",
            "fatal",
            "IF(low_zone.zone_id = high_zone.zone_id, 0, 1)",
            "array(low_zone.line, high_zone.line)",
        ),
        _QualityGate.counted("negative_demand", "fatal"),
        _QualityGate.counted("temp_range", "fatal"),
        _QualityGate.counted("humidity_range", "fatal"),
        _QualityGate(
            "extra_columns", "warn", "array_size(extra_columns)", "array(header)"
        ),
        _QualityGate(
            "row_count", "warn", f"IF(n_lines BETWEEN {min_rows} AND {max_rows}, 0, 1)"
        ),
        _QualityGate.counted("zero_demand", "warn"),
    ]
    results_df = derive(
        files.column_checks().join(
            _aggregate_line_violations(files), _FILE_KEYS, "left"
        ),
        gates=f"IF({columns_gate.n_bad} > 0, array({columns_gate.sql()}), {array_of(gate.sql() for gate in gates)})",
    )
    passed_expr = "NOT exists(gates, g -> g.severity = 'fatal' AND g.n_bad > 0)"
    return derive(results_df, file_passed=passed_expr).selectExpr(
        "file_name", "inline(gates)", "file_passed"
    )


def _aggregate_line_violations(files: SnapshotFiles) -> DataFrame:
    """Return each gate's violation count and first and last violation per file, pre-aggregating by timestamp."""
    zone_expr = f"IF(zone_id IS NULL, NULL, {struct_of('zone_id', 'line')})"
    per_timestamp_df = aggregate(
        files.lines().where("accepted"),
        ["file_name", "ts"],
        n_lines="count(*)",
        line="min(line)",
        low_zone=f"min({zone_expr})",
        high_zone=f"max({zone_expr})",
        **{name: f"count_if({rule})" for name, rule in _VALUE_RULES.items()},
        **{
            f"{name}_line": f"min(IF({rule}, line, NULL))"
            for name, rule in _VALUE_RULES.items()
        },
    )
    per_timestamp_df = Series.of(files.raw_lines, _FILE_KEYS).derive(
        per_timestamp_df, {"previous_ts": lag("ts")}
    )

    violation_exprs = {
        "bad_timestamps": ("IF(ts IS NULL, n_lines, 0)", "line"),
        "duplicate_timestamps": ("IF(ts IS NULL, 0, n_lines - 1)", "line"),
        "irregular_steps": (f"IF({_IRREGULAR_STEP}, 1, 0)", "line"),
        **{name: (name, f"{name}_line") for name in _VALUE_RULES},
    }
    aggs = {
        "n_lines": "sum(n_lines)",
        "low_zone": "min(low_zone)",
        "high_zone": "max(high_zone)",
    }
    for name, (count_expr, line_col) in violation_exprs.items():
        violation = f"IF({count_expr} > 0, {struct_of('ts', line=line_col)}, NULL)"
        aggs |= {
            name: f"sum({count_expr})",
            f"first_{name}": f"min({violation})",
            f"last_{name}": f"max({violation})",
        }
    return aggregate(per_timestamp_df, _FILE_KEYS, **aggs)


def manifest(files: SnapshotFiles) -> DataFrame:
    """Return each file's checksum, row count, time range and zones, and whether it is sorted by timestamp."""
    lines_df = files.lines()
    manifest_df = files.headers.join(
        _check_time_order(lines_df), _FILE_KEYS, "left"
    ).join(_summarise_zones(lines_df), _FILE_KEYS, "left")
    return project(
        manifest_df,
        "file_name",
        "sha256",
        n_rows="coalesce(n_rows, 0)",
        first_ts="first_ts",
        last_ts="last_ts",
        in_time_order="coalesce(in_time_order, true)",
        n_zones="coalesce(n_zones, 0)",
        zone_ids="coalesce(zone_ids, array())",
    )


def column_missing_rates(files: SnapshotFiles) -> DataFrame:
    """Return the rate of missing or unparseable values in each of the nine snapshot columns, per accepted file."""
    return missing_value_rates(
        files.lines().where("accepted"),
        "file_name",
        {"timestamp": "ts", "zone_id": "zone_id"},
    )


def summary(files: SnapshotFiles) -> DataFrame:
    """Return each file's checksum, row count, failed fatal gates, and missing-value rates for its nine columns."""
    gate_results_df = aggregate(
        evaluate_file_gates(files),
        _FILE_KEYS,
        file_passed="bool_and(file_passed)",
        failed_gates="sort_array(collect_list(IF(severity = 'fatal' AND n_bad > 0, gate, NULL)))",
    )
    ordered_rates_expr = array_of(
        f"max(IF(column_name = {text(name)}, missing_pct, NULL))" for name in COLUMNS
    )
    summary_df = files.headers.select("file_name", "sha256")
    for stats_df in (
        aggregate(files.raw_lines, _FILE_KEYS, n_rows="count(*)"),
        gate_results_df,
    ):
        summary_df = summary_df.join(stats_df, _FILE_KEYS, "left")
    missing_rates_df = aggregate(
        column_missing_rates(files), _FILE_KEYS, missing_pct=ordered_rates_expr
    )
    return summary_df.fillna(0, "n_rows").join(missing_rates_df, _FILE_KEYS, "left")


def _check_time_order(lines_df: DataFrame) -> DataFrame:
    """Check each file's time order: every chunk must be sorted and start no earlier than the previous chunks end."""
    chunk_key = struct_of(
        split_start="position.split_start",
        part=f"position.line_no DIV {_LINES_PER_CHUNK}",
    )
    timestamps_expr = f"sort_array(collect_list(IF(ts IS NULL, NULL, {struct_of('position', 'ts')}))).ts"
    chunks_df = aggregate(
        derive(lines_df, stretch=chunk_key),
        ["file_name", "stretch"],
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        rises=f"{timestamps_expr} = sort_array({timestamps_expr})",
    )
    preceding_window = "PARTITION BY file_name ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return aggregate(
        derive(chunks_df, reached=f"max(last_ts) OVER ({preceding_window})"),
        _FILE_KEYS,
        n_rows="sum(n_rows)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        in_time_order="bool_and(rises AND coalesce(first_ts >= reached, true))",
    )


def _summarise_zones(lines_df: DataFrame) -> DataFrame:
    zones_df = (
        lines_df.where("zone_id IS NOT NULL").select("file_name", "zone_id").distinct()
    )
    top_zones_df = top_k_per_group(zones_df, _FILE_KEYS, "zone_id", MAX_LISTED_ZONES)
    zone_lists_df = aggregate(
        top_zones_df, _FILE_KEYS, zone_ids="sort_array(collect_list(zone_id))"
    )
    return aggregate(zones_df, _FILE_KEYS, n_zones="count(*)").join(
        zone_lists_df, _FILE_KEYS
    )


def evaluate_zone_gates(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Return gate results and summary statistics for each zone of a multi-zone hourly DataFrame."""
    zone_stats_df = aggregate(
        series.derive(hourly_df, {"previous_ts": lag("ts")}),
        ZONE,
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        demand_rows="count(demand_mw)",
        price_rows="count(price_per_mwh)",
        temp_rows="count(temp_c)",
        avg_demand_mw="avg(demand_mw)",
        avg_price="avg(price_per_mwh)",
        irregular_steps=f"count_if({_IRREGULAR_STEP})",
        negative_demand=f"count_if({_VALUE_RULES['negative_demand']})",
        zero_demand=f"count_if({_VALUE_RULES['zero_demand']})",
        bad_weather=f"count_if({_VALUE_RULES['temp_range']} OR {_VALUE_RULES['humidity_range']})",
    )
    return derive(
        zone_stats_df, passed="irregular_steps + negative_demand + bad_weather = 0"
    )

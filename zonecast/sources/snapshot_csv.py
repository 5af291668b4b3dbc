"""CSV snapshots: exports of the hourly DataFrame whose columns may appear in any order.

Files are comma-delimited and unquoted, with LF or CRLF line endings. Empty lines are skipped.
Spark's CSV reader applies one column order to all files, so this module splits each line itself
and maps the fields using the header of the source file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    prevent_inlining,
    project,
    struct_of,
    text,
)
from zonecast.functions.parsing import parse_number, parse_timestamp
from zonecast.operators.joins import join_per_group
from zonecast.operators.series import Series
from zonecast.operators.sizing import max_group_rows, spread
from zonecast.sources.files import FileSet
from zonecast.sources.tables import MEASURES, double_columns_ddl
from zonecast.storage.scratch import materialize

FILE_KEY = ("file_name",)
COLUMNS = ("timestamp", "zone_id", *MEASURES)
SCHEMA = f"timestamp timestamp, zone_id string, {double_columns_ddl(MEASURES)}"

_EXPECTED_COLUMNS = array_of(map(text, COLUMNS))
_HEADER_COLUMNS = "coalesce(split(header, ','), array())"
_FIELD_INDEXES = f"transform({_EXPECTED_COLUMNS}, name -> CAST(array_position({_HEADER_COLUMNS}, name) AS INT) - 1)"


@dataclass(frozen=True)
class SnapshotFiles:
    """A set of snapshot files.

    ``headers`` has one row per file (``file_name``, ``header``, ``sha256``). ``raw_lines`` has one row
    per data line (``file_name``, ``position``, ``line``, and the index of each column in that file).
    """

    headers: DataFrame
    raw_lines: DataFrame

    @classmethod
    def from_table(cls, files_df: DataFrame) -> SnapshotFiles:
        """Load snapshots from a table with one row per file (``file_name``, ``csv_text``)."""
        split_df = derive(
            files_df,
            lines=prevent_inlining(
                r"array_remove(split(replace(csv_text, '\r\n', '\n'), '\n'), '')"
            ),
        )
        split_df = derive(split_df, header="get(lines, 0)")
        lines_df = derive(split_df, field_numbers=_FIELD_INDEXES).selectExpr(
            "file_name", "field_numbers", "posexplode_outer(lines) AS (line_no, line)"
        )
        lines_df = project(
            lines_df.where("line_no > 0"),
            "file_name",
            "field_numbers",
            "line",
            position=struct_of(split_start="0L", line_no="CAST(line_no AS BIGINT)"),
        )
        headers_df = project(
            split_df, "file_name", "header", sha256="sha2(csv_text, 256)"
        )
        return cls(
            headers_df, spread(lines_df, ["file_name", "position"], scan=files_df)
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, pattern: str = "*.csv"
    ) -> SnapshotFiles:
        """Load one file, or all matching files under a folder. Large files are split across tasks."""
        files = FileSet(spark, path, pattern)
        lines_df = project(
            files.lines().where("line != ''"),
            "file_name",
            "line",
            position=struct_of("split_start", line_no="monotonically_increasing_id()"),
        )
        first_lines_df = aggregate(
            lines_df,
            FILE_KEY,
            first=f"min({struct_of('position', 'line')})",
            n_lines="count(*)",
        )
        first_lines_df = materialize(
            project(
                first_lines_df,
                *FILE_KEY,
                "n_lines",
                header="first.line",
                header_position="first.position",
            )
        )
        series_spec = Series.listing(
            first_lines_df.where(f"n_lines > {max_group_rows(spark)}"), FILE_KEY
        )
        headers_df = project(
            first_lines_df, *FILE_KEY, "header_position", field_numbers=_FIELD_INDEXES
        )
        data_lines_df = join_per_group(
            lines_df, headers_df, series_spec, FILE_KEY
        ).where("position > header_position")
        return cls(
            files.checksums()
            .join(first_lines_df, "file_name", "left")
            .select("file_name", "header", "sha256"),
            data_lines_df.select("file_name", "field_numbers", "line", "position"),
        )

    def column_checks(self) -> DataFrame:
        """Return the missing and extra columns in each file's header."""
        return project(
            self.headers,
            "file_name",
            "header",
            missing_columns=f"array_except({_EXPECTED_COLUMNS}, {_HEADER_COLUMNS})",
            extra_columns=f"filter({_HEADER_COLUMNS}, name -> NOT array_contains({_EXPECTED_COLUMNS}, name))",
        )

    def lines(self) -> DataFrame:
        """Parse every data line into typed fields. Missing columns and invalid values become null.

        ``accepted`` is true if the source file has all snapshot columns.
        """
        field_exprs = {
            name: f"get(fields, field_numbers[{index}])"
            for index, name in enumerate(COLUMNS)
        }
        return project(
            derive(self.raw_lines, fields=prevent_inlining("split(line, ',')")),
            "file_name",
            "position",
            "line",
            accepted="array_min(field_numbers) >= 0",
            zone_id=f"nullif({field_exprs['zone_id']}, '')",
            ts=prevent_inlining(parse_timestamp(field_exprs["timestamp"])),
            **{measure: parse_number(field_exprs[measure]) for measure in MEASURES},
        )

    def rows(self) -> DataFrame:
        """Return the rows with a valid timestamp from accepted files."""
        return (
            self.lines()
            .where("accepted AND ts IS NOT NULL")
            .select("file_name", "zone_id", "ts", *MEASURES)
        )


def to_snapshot(hourly_df: DataFrame) -> DataFrame:
    """Rename and reorder the columns of an hourly DataFrame to match the snapshot schema."""
    return hourly_df.selectExpr("ts AS timestamp", *COLUMNS[1:])


def from_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Convert a snapshot back to the hourly schema. Inverse of :func:`to_snapshot`."""
    return snapshot_df.selectExpr("zone_id", "timestamp AS ts", *MEASURES)

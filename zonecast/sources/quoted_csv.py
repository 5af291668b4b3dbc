"""Read CSV files whose quoted fields may contain commas, escaped quotes and newlines (RFC 4180).

Spark's CSV reader applies one column order to all files and keeps the raw text only for corrupt
records. It is therefore used twice: first to split files into raw records, then to parse those into fields,
which are matched against their own file's header. Backslashes are not escape characters.

Because fields may contain newlines, Spark reads each file in a single task. Files that are too large
for this are split into records by :mod:`zonecast.sources.csv_splits` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.errors import MissingInputError
from zonecast.functions.expressions import aggregate, array_of, derive, project, text
from zonecast.functions.parsing import parse_number_array, parse_timestamp
from zonecast.operators.joins import join_per_group
from zonecast.operators.series import Series
from zonecast.sources.csv_splits import assemble_records
from zonecast.storage.folders import Folder

MAX_WHOLE_FILE_BYTES = "spark.zonecast.maxWholeFileBytes"

# Fault code reported when a value fails to parse, by data type.
_PARSE_FAULT_BY_TYPE = {"double": "bad_number", "timestamp": "bad_time"}
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "mode": "PERMISSIVE"}
_END_SENTINEL = uuid.uuid4().hex


def read_records(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read matching files under a folder into one row per record: the schema's columns, file, raw_text and fault.

    Empty and unparseable values become null; all others are preserved exactly. ``fault`` is null, or the first of
    'missing_column' (absent from the header), 'field_count' (differs from the header), 'bad_number' and 'bad_time'.
    An unclosed quote extends its record up to the next quote. ``materialize`` ensures that a DataFrame
    is computed only once.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if not set(column_types.values()) <= {"string", *_PARSE_FAULT_BY_TYPE}:
        raise ValueError(
            f"columns must be of type string, {' or '.join(_PARSE_FAULT_BY_TYPE)}"
        )
    records = materialize(_read_raw_records(spark, folder, pattern))
    # Find headers by position, since aggregating the raw text would sort every record.
    file_stats = materialize(
        aggregate(records, ["file"], position="min(position)", n_rows="count(*)")
    )
    first_records = records.join(file_stats, ["file", "position"], "left_semi")
    headers = materialize(
        project(first_records, "file", header="raw_text", header_at="position")
    )
    (max_fields,) = aggregate(
        headers, [], widest="coalesce(max(regexp_count(header, ',')), 0) + 1"
    ).first()
    layouts = project(
        _parse_fields(
            headers, "trim(LEADING '\N{BYTE ORDER MARK}' FROM header)", max_fields
        ),
        "file",
        "header_at",
        n_columns="n_fields",
        places=array_of(
            f"int(array_position(fields, {text(name)})) - 1" for name in column_types
        ),
    )
    data_records = join_per_group(
        records, layouts, Series.of_sizes(file_stats, ["file"]), ["file"]
    ).where("position != header_at")
    return _cast_fields(
        _parse_fields(data_records, "raw_text", max_fields), column_types
    )


def _read_raw_records(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    if not Folder(spark, str(folder)).exists():
        raise MissingInputError(f"{folder} does not exist")
    file_options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    location_exprs = {
        "file": "_metadata.file_path",
        "position": "monotonically_increasing_id()",
    }
    is_small_file = f"_metadata.file_size <= {int(spark.conf.get(MAX_WHOLE_FILE_BYTES, str(256 << 20)))}"

    # With a single-column schema, Spark treats every multi-field record as corrupt and exposes its raw text.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="_corrupt_record"
    )
    small_files_df = reader.csv(
        str(folder), "only_field string, _corrupt_record string", **file_options
    ).where(is_small_file)
    records = project(
        small_files_df,
        **location_exprs,
        raw_text="coalesce(_corrupt_record, only_field)",
    )
    large_files_df = spark.read.text(str(folder), lineSep="\n", **file_options).where(
        f"NOT {is_small_file}"
    )
    if not large_files_df.isEmpty():
        lines = project(
            large_files_df,
            **location_exprs,
            part="_metadata.file_block_start",
            line="value",
        )
        records = records.unionByName(assemble_records(lines))
    return derive(records, raw_text=r"btrim(raw_text, '\r\n')").where("raw_text != ''")


def _parse_fields(df: DataFrame, record_expr: str, max_fields: int) -> DataFrame:
    """Add each record's ``fields`` and ``n_fields``, which is -1 if the field count exceeds ``max_fields``.

    The parser pads short records with nulls, so a random sentinel is appended to mark the end of the record.
    """
    field_names = [f"field{n}" for n in range(max_fields + 1)]
    # Only unquoted empty fields are parsed as null.
    options = {**_CSV_OPTIONS, "nullValue": _END_SENTINEL[::-1]}
    parsed = F.from_csv(
        F.expr(f"concat({record_expr}, ',{_END_SENTINEL}')"),
        ", ".join(f"{n} string" for n in field_names),
        options,
    )
    with_fields = derive(
        df.withColumn("_parsed", parsed),
        fields=array_of(f"_parsed.{name}" for name in field_names),
    )
    return derive(
        with_fields.drop("_parsed"),
        n_fields=f"array_position(fields, '{_END_SENTINEL}') - 1",
    )


def _cast_fields(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    cell_exprs = {
        f"_cell{n}": f"nullif(get(fields, places[{n}]), '{_END_SENTINEL}')"
        for n in range(len(column_types))
    }
    cells_df = project(
        df, "file", "raw_text", "places", "n_fields", "n_columns", **cell_exprs
    )
    columns = [
        (cell, name, dtype)
        for cell, (name, dtype) in zip(cell_exprs, column_types.items(), strict=True)
    ]
    numeric_cells = [cell for cell, _, dtype in columns if dtype == "double"]
    if numeric_cells:
        cells_df = derive(
            cells_df, _numbers=parse_number_array(array_of(numeric_cells))
        )

    def cast_cell(cell: str, dtype: str) -> str:
        if dtype == "double":
            return f"get(_numbers, {numeric_cells.index(cell)})"
        return (
            parse_timestamp(cell)
            if dtype == "timestamp"
            else f"replace({cell}, ',{_END_SENTINEL}')"
        )

    cast_exprs = {name: cast_cell(cell, dtype) for cell, name, dtype in columns}
    fault_checks = [
        ("array_min(places) < 0", "missing_column"),
        ("n_fields != n_columns", "field_count"),
    ] + [
        (f"{cell} != '' AND `{name}` IS NULL", fault)
        for fault_dtype, fault in _PARSE_FAULT_BY_TYPE.items()
        for cell, name, dtype in columns
        if dtype == fault_dtype
    ]
    first_fault = f"CASE {' '.join(f'WHEN {condition} THEN {text(fault)}' for condition, fault in fault_checks)} END"
    return derive(derive(cells_df, **cast_exprs), fault=first_fault).select(
        *column_types, "file", "raw_text", "fault"
    )

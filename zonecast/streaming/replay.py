"""Replay stored tables through a streaming job in batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import derive, project
from zonecast.parallel import run_concurrently
from zonecast.storage.formats import write_rows
from zonecast.storage.scratch import temporary_folder

DEFAULT_NUM_DELIVERIES = 3


def replay(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    order_by: str | None = None,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Split ``tables`` into deliveries and run the job after each; every row is delivered once, unchanged.

    ``job`` is called with one landing folder per table. Rows are range-partitioned into deliveries by the
    timestamp column ``order_by``, or hash-partitioned if it is not given.
    """
    spark = tables[0].sparkSession
    with temporary_folder(spark) as root:
        landing_folders = [
            (root / f"table-{index}").create() for index in range(len(tables))
        ]
        delivery_exprs = [
            _delivery_number_sql(df, order_by, num_deliveries) for df in tables
        ]

        def stage_delivery(delivery: int, index: int) -> None:
            write_rows(
                tables[index].where(f"{delivery_exprs[index]} = {delivery}"),
                (root / f"due-{index}").path,
            )

        def build_staging_tasks(delivery: int) -> list[Callable[[], None]]:
            return (
                [
                    partial(stage_delivery, delivery, index)
                    for index in range(len(tables))
                ]
                if delivery < num_deliveries
                else []
            )

        def run_job() -> None:
            job(
                *(landing_folder.path for landing_folder in landing_folders)
            ).awaitTermination()

        run_concurrently(spark, *build_staging_tasks(0))
        for delivery in range(num_deliveries):
            for index, landing_folder in enumerate(landing_folders):
                (root / f"due-{index}").move_to(landing_folder / f"delivery-{delivery}")
            run_concurrently(spark, run_job, *build_staging_tasks(delivery + 1))


def replay_by_day(
    job: Callable[[str], StreamingQuery], df: DataFrame, order_by: str
) -> None:
    """Like :func:`replay` for one table, with a delivery for each UTC day of the timestamp column ``order_by``."""
    with temporary_folder(df.sparkSession) as root:
        staging_folder = root / "due"
        landing_folder = (root / "table").create()
        write_rows(
            derive(df, day=epoch_day(order_by)),
            staging_folder.path,
            partition_by=["day"],
        )
        for day in sorted(
            int(name.removeprefix("day=")) for name in staging_folder.matches("day=*")
        ):
            (staging_folder / f"day={day}").move_to(landing_folder / f"delivery-{day}")
            job(landing_folder.path).awaitTermination()


def _delivery_number_sql(
    df: DataFrame, order_by: str | None, num_deliveries: int
) -> str:
    if order_by is None:
        return f"pmod(xxhash64({', '.join(df.columns)}), {num_deliveries})"
    micros_expr = f"unix_micros({order_by})"
    probabilities = [delivery / num_deliveries for delivery in range(1, num_deliveries)]
    boundaries = (
        project(df, micros=micros_expr).approxQuantile("micros", probabilities, 0.01)
        if probabilities
        else []
    )
    return " + ".join(
        [
            "0",
            *(f"IF({micros_expr} > {int(boundary)}L, 1, 0)" for boundary in boundaries),
        ]
    )

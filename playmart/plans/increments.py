"""Incrementally load JSON deliveries into the staging tables and the star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.maintenance.dimensions import add_new_rows
from playmart.maintenance.erasure import exclude_erased_users
from playmart.operators.joins import lookup_join
from playmart.plans.load import resize_buckets
from playmart.plans.staging import LoadError, stage_valid_records
from playmart.session import materialize, side_by_side
from playmart.sources.records import Delivery
from playmart.star import StagedStar
from playmart.star.rows import build_songplay_rows
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.constraints import append_validated
from playmart.warehouse.merging import reset_ledgers_after_drop
from playmart.warehouse.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
)

# Ledgers of the files registered to each delivery, and of the deliveries committed to all tables.
DELIVERED_FILES = Table(
    "delivered_files", {"file_path": "string", "delivery_no": "int"}
)
FINISHED_DELIVERIES = Table("finished_deliveries", {"delivery_no": "int"})


def load_incremental_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Load the files in `delivery` that have not been ingested since the last reset.

    The result matches a single full load of all files, and existing rows and ids are unchanged.
    Files are registered under a delivery number before any data is written, so an interrupted call
    is resumed by the next one, whose delivery must include those files again.
    """
    reset_ledgers_after_drop(
        warehouse, STAGING_EVENTS, DELIVERED_FILES, FINISHED_DELIVERIES
    )
    log_paths_df, song_paths_df = (
        read_fn().select("file_path")
        for read_fn in (delivery.log_lines, delivery.song_files)
    )
    input_files_df = materialize(log_paths_df.union(song_paths_df).distinct())
    last_delivery_no = _get_last_delivery_no(warehouse, DELIVERED_FILES)
    if last_delivery_no > _get_last_delivery_no(warehouse, FINISHED_DELIVERIES):
        if (
            missing_file := _get_delivery_files(warehouse, last_delivery_no)
            .join(input_files_df, "file_path", "left_anti")
            .first()
        ):
            raise LoadError(
                STAGING_EVENTS,
                f"a stopped delivery still needs {missing_file.file_path}",
            )
        _apply_delivery(warehouse, delivery, last_delivery_no)
    new_files_df = input_files_df.join(
        warehouse.read_or_empty(DELIVERED_FILES), "file_path", "left_anti"
    )
    if not new_files_df.isEmpty():
        warehouse.append(
            DELIVERED_FILES,
            new_files_df.withColumn("delivery_no", F.lit(last_delivery_no + 1)),
        )
        _apply_delivery(warehouse, delivery, last_delivery_no + 1)


def _apply_delivery(warehouse: Warehouse, delivery: Delivery, delivery_no: int) -> None:
    def get_idempotent_writer(table: Table) -> Warehouse:
        return warehouse.once(
            f"add to {table.name} {warehouse.generation(STAGING_EVENTS)}", delivery_no
        )

    files_df = _get_delivery_files(warehouse, delivery_no)
    filtered_delivery = Delivery(
        lambda: lookup_join(delivery.log_lines(), files_df, ["file_path"], "left_semi"),
        lambda: lookup_join(
            delivery.song_files(), files_df, ["file_path"], "left_semi"
        ),
        delivery.field_map,
    )
    for table in STAGING_TABLES:
        decoded_df = filtered_delivery.decoded(table).withColumn(
            "delivery_no", F.lit(delivery_no)
        )
        stage_valid_records(
            get_idempotent_writer(table), _with_delivery_no(table), decoded_df
        )
    resize_buckets(warehouse)

    events_df, catalog_df = (
        warehouse.read(_with_delivery_no(table)) for table in STAGING_TABLES
    )
    events_df, is_new = exclude_erased_users(warehouse, events_df), F.col(
        "delivery_no"
    ).eqNullSafe(delivery_no)
    increment = StagedStar(events_df.where(is_new), catalog_df.where(is_new))

    def append_increment(table: Table) -> None:
        if table is not SONGPLAYS:
            return add_new_rows(get_idempotent_writer(table), table, increment)
        plays_df = build_songplay_rows(increment.events, catalog_df)
        if not increment.catalog.isEmpty():
            plays_df = plays_df.union(
                build_songplay_rows(
                    events_df.where(~is_new), materialize(increment.catalog)
                )
            )
        return append_validated(get_idempotent_writer(table), table, plays_df)

    with side_by_side(warehouse.spark, append_increment, STAR_TABLES) as results:
        list(results)
    finished_df = warehouse.spark.sql("SELECT ? AS delivery_no", [delivery_no])
    warehouse.append(FINISHED_DELIVERIES, finished_df)


def _with_delivery_no(staging_table: Table) -> Table:
    return replace(
        staging_table, columns={**staging_table.columns, "delivery_no": "int"}
    )


def _get_delivery_files(warehouse: Warehouse, delivery_no: int) -> DataFrame:
    return (
        warehouse.read(DELIVERED_FILES)
        .where(F.col("delivery_no") == delivery_no)
        .select("file_path")
    )


def _get_last_delivery_no(warehouse: Warehouse, ledger: Table) -> int:
    return warehouse.read_or_empty(ledger).agg(F.max("delivery_no")).first()[0] or 0

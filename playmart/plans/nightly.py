"""Nightly job that incrementally updates a warehouse with the latest deliveries."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.maintenance import daily_plays, dimensions, levels, plays
from playmart.maintenance.erasure import exclude_erased_users
from playmart.session import side_by_side
from playmart.star import StagedStar
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import (
    ARTISTS,
    DIMENSION_TABLES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)

log = logging.getLogger(__name__)

MAINTAINED_TABLES = (
    SONGPLAYS,
    plays.PENDING_PLAYS,
    dimensions.CURRENT_USERS,
    dimensions.CURRENT_SONGS,
    TIME,
    levels.LEVEL_HISTORY,
    daily_plays.DAILY_PLAYS,
    USERS,
    SONGS,
    ARTISTS,
)


def apply_deliveries(
    warehouse: Warehouse,
    events_df: DataFrame,
    catalog_df: DataFrame,
    after_date: date | None,
    through_date: date,
) -> None:
    """Apply the records with `after_date` < `file_date` <= `through_date`.

    There is no lower bound if `after_date` is None. Redelivered plays are deduplicated, and plays
    of unknown songs stay pending until their song arrives. The steps write to different tables and
    run concurrently. Each is idempotent, so an interrupted run can be retried with the same dates.
    """
    has_arrived = F.col("file_date") <= through_date
    is_new = (
        has_arrived & (F.col("file_date") > after_date) if after_date else has_arrived
    )
    increment = StagedStar(
        exclude_erased_users(warehouse, events_df.where(is_new)),
        catalog_df.where(is_new),
    )
    known_songs_df = catalog_df.where(has_arrived)
    load_no = int(f"{through_date:%Y%m%d}")
    steps = {
        "plays": partial(
            plays.settle_delivery, warehouse, increment.events, known_songs_df, load_no
        ),
        **{
            t.name: partial(dimensions.add_new_rows, warehouse, t, increment)
            for t in DIMENSION_TABLES
        },
        "current users": partial(
            dimensions.merge_users, warehouse, increment.events, load_no
        ),
        "current songs": partial(dimensions.merge_songs, warehouse, increment.catalog),
        "levels": partial(
            levels.update_level_history, warehouse, increment.events, load_no
        ),
        "daily totals": partial(
            daily_plays.refresh_days, warehouse, increment.events, load_no
        ),
    }
    with side_by_side(warehouse.spark, lambda step: step(), steps.values()) as results:
        for name, _ in zip(steps, results):
            log.info("%s: up to date through %s", name, through_date)

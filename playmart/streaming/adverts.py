"""Attribute upgrades to the adverts that the same user heard in the preceding hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    is_valid_timestamp,
    time_bucket,
    timestamp_of,
    week_of,
)
from playmart.functions.values import all_not_null
from playmart.operators.joins import skew_join, anti_join_aggregated
from playmart.streaming.job import StreamJob
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import collect_partition_values

ATTRIBUTION_WINDOW_MS = HOUR_MS

ADVERT_UPGRADES = Table(
    "advert_upgrades",
    {
        "user_id": "bigint",
        "upgrade_time": "timestamp_ntz",
        "advert_time": "timestamp_ntz",
        "lead_ms": "bigint",
    },
    key=["user_id", "upgrade_time", "advert_time"],
)

# Join state: all adverts and upgrades seen so far, since either side of a match may arrive late.
TOUCHPOINTS = Table(
    "touchpoints",
    {"user_id": "bigint", "ts": "bigint", "page": "string", "week_start": "date"},
    key=["user_id", "ts", "page"],
    partition_by=["week_start"],
)


def create_advert_attribution_job() -> StreamJob:
    """Create a job that appends each advert-upgrade pair once, as soon as both events arrive."""

    def prepare(events: DataFrame) -> DataFrame:
        is_touchpoint = (
            F.col("page").isin("Advert", "Upgraded")
            & all_not_null("userid")
            & is_valid_timestamp()
        )
        return events.where(is_touchpoint).selectExpr("userid AS user_id", "ts", "page")

    return StreamJob("advert_upgrades", ADVERT_UPGRADES, prepare, _append_attributions)


def _append_attributions(warehouse: Warehouse, arrived: DataFrame) -> None:
    weeks = collect_partition_values(
        arrived,
        week_of(F.col("ts") - ATTRIBUTION_WINDOW_MS),
        week_of(F.col("ts") + ATTRIBUTION_WINDOW_MS),
    )
    existing = warehouse.read_or_empty(TOUCHPOINTS, weeks)
    deduplicated = anti_join_aggregated(arrived.distinct(), existing, TOUCHPOINTS.key)
    draft = warehouse.draft(
        TOUCHPOINTS, deduplicated.withColumn("week_start", week_of("ts"))
    )
    new_rows = warehouse.read_draft(draft)
    # Commit the pairs first: if the batch is retried between commits, its rows must still be new.
    warehouse.append(
        ADVERT_UPGRADES,
        _pairs(new_rows, existing.union(new_rows)).union(_pairs(existing, new_rows)),
    )
    warehouse.publish(draft)


def _pairs(upgrade_source: DataFrame, advert_source: DataFrame) -> DataFrame:
    """Range join upgrades to adverts, comparing only the same and the previous hourly bucket."""
    hour_bucket = time_bucket("ts", ATTRIBUTION_WINDOW_MS)
    upgrades = upgrade_source.where("page = 'Upgraded'").select(
        "user_id",
        F.explode(F.array(hour_bucket - 1, hour_bucket)).alias("slot"),
        F.col("ts").alias("upgraded"),
    )
    adverts = advert_source.where("page = 'Advert'").select(
        "user_id", hour_bucket.alias("slot"), "ts"
    )
    pairs = skew_join(adverts, upgrades, ["user_id", "slot"]).select(
        "user_id",
        timestamp_of("upgraded").alias("upgrade_time"),
        timestamp_of("ts").alias("advert_time"),
        (F.col("upgraded") - F.col("ts")).alias("lead_ms"),
    )
    return pairs.where(F.col("lead_ms").between(0, ATTRIBUTION_WINDOW_MS))

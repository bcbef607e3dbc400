"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task, and one shared account or one runaway session
can hold a third of a log. To handle this skew, these operators split each group into ordered
slices, such as hours, run the window within each slice, and resolve slice boundaries in a second
window that processes only one or two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, SECOND_MS, time_bucket
from playmart.operators.joins import compute_salt_counts
from playmart.operators.rows import get_parallelism


def with_time_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `slice` column: `ts` truncated to the hour, or to the second for hot keys.

    A (group, hour) key is hot if it holds over half a task's share of all rows, so there are few
    enough to broadcast.
    """
    key_hash = F.hash(*keys, time_bucket("ts", HOUR_MS))
    hot_keys_df = F.broadcast(
        compute_salt_counts(df, key_hash, get_parallelism(df.sparkSession))
    )
    flagged_df = df.withColumn("_key_hash", key_hash).join(
        hot_keys_df, "_key_hash", "left"
    )
    slice_ms = F.when(F.isnull("_salts"), HOUR_MS).otherwise(SECOND_MS)
    return flagged_df.select(
        *df.columns, (F.col("ts") - F.pmod("ts", slice_ms)).alias("slice")
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window, partitioned by `keys` and sorted by `order`.

    `slices` must be non-null and non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slices: Column

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a `next` struct with `columns` of the group's next row, or null if there is none."""
        return self._with_neighbour(df, columns, "next", F.lead, F.lag)

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a `previous` struct with `columns` of the group's previous row, or null if none."""
        return self._with_neighbour(df, columns, "previous", F.lag, F.lead)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group as `output_col`."""
        sliced_df = df.withColumn("_slice", self.slices)
        preceding_count = F.sum("count").over(self._across()) - F.col("count")
        counts_df = sliced_df.groupBy(*self._slice_keys).count()
        offsets_df = counts_df.select(
            *self._slice_keys, preceding_count.alias("_offset")
        )
        row_number = F.col("_offset") + F.row_number().over(self._inside())
        numbered_df = sliced_df.join(offsets_df, self._slice_keys).withColumn(
            output_col, row_number
        )
        return numbered_df.select(*df.columns, output_col)

    def with_nearest(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add `before` and `after`: the nearest preceding and following non-null `value_col`.

        This is an as-of join in both directions. `value_col` must increase in window order.
        """
        sliced_df = df.withColumn("_slice", self.slices)
        bounds_df = sliced_df.groupBy(*self._slice_keys).agg(
            F.min(value_col).alias("first"), F.max(value_col).alias("last")
        )
        carryover_df = bounds_df.select(
            *self._slice_keys,
            _nearest_non_null("lag", "last")
            .over(self._across())
            .alias("_carried_before"),
            _nearest_non_null("lead", "first")
            .over(self._across())
            .alias("_carried_after"),
        )
        before = F.coalesce(
            _nearest_non_null("lag", value_col).over(self._inside()), "_carried_before"
        )
        after = F.coalesce(
            _nearest_non_null("lead", value_col).over(self._inside()), "_carried_after"
        )
        return sliced_df.join(carryover_df, self._slice_keys).select(
            *df.columns, before.alias("before"), after.alias("after")
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: Sequence[str],
        output_col: str,
        offset_fn: Callable[[Column], Column],
        reverse_fn: Callable[[Column], Column],
    ) -> DataFrame:
        neighbour = offset_fn(F.struct(*columns))
        slice_window = self._inside()
        windowed_df = df.withColumn("_slice", self.slices).withColumns(
            {
                output_col: neighbour.over(slice_window),
                "_at_far_end": reverse_fn(F.lit(0)).over(slice_window).isNull(),
            }
        )
        is_unresolved = F.col(output_col).isNull()
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundary_df = (
            windowed_df.where(is_unresolved | F.col("_at_far_end"))
            .withColumn("_across", neighbour.over(group_window))
            .where(is_unresolved)
            .select(*df.columns, F.col("_across").alias(output_col))
        )
        return (
            windowed_df.where(~is_unresolved)
            .select(*df.columns, output_col)
            .union(boundary_df)
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def _nearest_non_null(function_name: str, column: str) -> Column:
    return F.expr(f"{function_name}(`{column}`) IGNORE NULLS")

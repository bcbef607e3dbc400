"""Load decoded records into the staging tables, under one of three policies for invalid records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.session import checkpoint_df
from playmart.sources.json_files import resolve_line_numbers
from playmart.sources.records import (
    BLANK,
    filter_invalid_records,
    filter_valid_records,
    is_valid_record,
)
from playmart.warehouse import Draft, Table, Warehouse
from playmart.warehouse.constraints import write_quarantine_draft

LOAD_REJECTS = Table(
    "load_rejects",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "raw_text": "string",
    },
    key=["source", "file_path", "line_no"],
)

FILE_LOADS = Table(
    "file_loads",
    {
        "file_path": "string",
        "record_count": "bigint",
        "bad_count": "bigint",
        "first_bad_line": "bigint",
        "status": "string",
        "loaded_rows": "bigint",
    },
    key=["file_path"],
)


class LoadError(RuntimeError):
    """Raised when a strict load finds data that violates the schema of `table`.

    Nothing is written to the table.
    """

    def __init__(self, table: Table, detail: str):
        super().__init__(f"{table.name} was not loaded: {detail}")
        self.table = table


def write_staging_drafts(
    warehouse: Warehouse,
    table: Table,
    decoded_df: DataFrame,
    strict: bool = False,
    load_id: str | None = None,
) -> list[Draft]:
    """Write drafts of valid records for `table` and invalid records for the reject table.

    The input is parsed only once. Each task writes the records it decoded, so output files are
    only as balanced as the input partitions. With `strict`, an invalid record raises `LoadError`
    instead of being quarantined.
    """
    draft = warehouse.draft(table, decoded_df, accept=is_valid_record())
    if draft.refused is None:
        return [draft]
    rejected_df = filter_invalid_records(draft.refused)
    if "split" in decoded_df.columns:
        position_table = Table(
            table.name, {"file_path": "string", "split": "bigint", "line_no": "bigint"}
        )
        accepted_df = warehouse.read_draft(replace(draft, table=position_table))
        rejected_df = resolve_line_numbers(
            rejected_df, accepted_df.union(position_table.conform(draft.refused))
        )
    if not strict:
        return [
            write_quarantine_draft(warehouse, LOAD_REJECTS, rejected_df, load_id),
            draft,
        ]
    first_reject = (
        rejected_df.select("file_path", "line_no", "reason")
        .orderBy("file_path", "line_no")
        .first()
    )
    if first_reject:
        raise LoadError(
            table,
            f"{first_reject.file_path}, line {first_reject.line_no}: {first_reject.reason}",
        )
    return [draft]


def stage_valid_records(
    warehouse: Warehouse, table: Table, decoded_df: DataFrame
) -> None:
    """Append valid records to `table` and invalid records to the reject table."""
    if not warehouse.already_wrote(table):
        warehouse.create(LOAD_REJECTS)
        warehouse.publish(*write_staging_drafts(warehouse, table, decoded_df))


def stage_valid_files(
    warehouse: Warehouse, table: Table, decoded_df: DataFrame
) -> None:
    """Append fully valid files to `table` and record each file's load status in `FILE_LOADS`."""
    decoded_df = checkpoint_df(decoded_df.drop("raw_text"))
    outcomes_draft = warehouse.draft(FILE_LOADS, summarize_file_outcomes(decoded_df))
    failed_files = (
        warehouse.read_draft(outcomes_draft)
        .where("status = 'failed'")
        .select("file_path")
    )
    valid_df = lookup_join(
        filter_valid_records(decoded_df), failed_files, ["file_path"], "left_anti"
    )
    warehouse.publish(warehouse.draft(table, valid_df), outcomes_draft)


def summarize_file_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return each file's load status. A file with any invalid record fails and loads no rows."""
    is_invalid = F.col("reason") != BLANK
    file_stats = decoded_df.groupBy("file_path").agg(
        F.count_if(~F.col("reason").eqNullSafe(BLANK)).alias("record_count"),
        F.count_if(is_invalid).alias("bad_count"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
    )
    return file_stats.selectExpr(
        "*",
        "IF(bad_count > 0, 'failed', 'loaded') AS status",
        "IF(bad_count > 0, 0, record_count) AS loaded_rows",
    )

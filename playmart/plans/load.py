"""Load JSON logs and song files into the staging tables, and from there into the star schema."""

import json
import logging
import uuid
from collections.abc import Sequence

from playmart.maintenance.erasure import exclude_erased_users
from playmart.plans.staging import write_staging_drafts
from playmart.plans.strict import write_strict_draft
from playmart.session import side_by_side
from playmart.sources.records import Delivery
from playmart.star import StagedStar
from playmart.warehouse import Draft, Table, Warehouse
from playmart.warehouse.constraints import write_validated_drafts
from playmart.warehouse.schema import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

# Target bytes of staged events per bucket in the star schema tables.
BUCKET_BYTES = 256 * 2**20


def resize_buckets(warehouse: Warehouse, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Raise an empty star schema's bucket count to a power of two sized for the staged events."""
    if not any(map(warehouse.is_filled, STAR_TABLES)):
        num_buckets = 2 ** (warehouse.size(STAGING_EVENTS) // bucket_bytes).bit_length()
        for table in STAR_TABLES:
            warehouse.raise_buckets(table, num_buckets)


class LoadJob:
    """A resumable load of one delivery, which may take several attempts.

    Each table is appended to and committed separately, and the star schema is built from the full
    contents of the staging tables. Each commit records `load_id`, so a new `LoadJob` with the id of
    an interrupted one loads only the remaining tables, in this process or another.

    Invalid records and rows missing a required value are quarantined. With `strict` they raise
    `LoadError` instead, which leaves the earlier tables loaded. Events of erased users are staged
    but excluded from the star schema, even after a reset.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        load_id: str | None = None,
        strict: bool = False,
    ):
        self.warehouse = warehouse
        self.delivery = delivery
        self.load_id = load_id or uuid.uuid4().hex
        self.strict = strict
        self._journal = f"{warehouse.location}/_loads/{self.load_id}"

    def run(self, until: Table = ALL_TABLES[-1]) -> list[Table]:
        """Load the pending tables, up to and including `until`, and return them."""
        target_tables = ALL_TABLES[: ALL_TABLES.index(until) + 1]
        pending_tables = [table for table in target_tables if not self._finished(table)]
        self._note_attempt(pending_tables)
        self._fill([table for table in pending_tables if table in STAGING_TABLES])
        resize_buckets(self.warehouse)
        self._fill([table for table in pending_tables if table in STAR_TABLES])
        return pending_tables

    def attempts(self) -> dict[str, int]:
        """Return the 1-based number of the attempt that committed each loaded table."""
        fs = self.warehouse.files
        last_attempts = {
            name: attempt_no
            for attempt_no, entry in enumerate(fs.names(self._journal), start=1)
            for name in json.loads(fs.read_text(f"{self._journal}/{entry}"))["missing"]
        }
        return {
            table.name: last_attempts[table.name]
            for table in ALL_TABLES
            if self._finished(table)
        }

    def _fill(self, tables: Sequence[Table]) -> None:
        """Write independent tables concurrently, and commit them in order."""
        try:
            with side_by_side(self.warehouse.spark, self._drafts, tables) as results:
                for table, drafts in zip(tables, results):
                    self._target(table).publish(*drafts)
                    position = ALL_TABLES.index(table) + 1
                    log.info(
                        "loaded %s (%d of %d)", table.name, position, len(ALL_TABLES)
                    )
        except Exception:
            for table in tables:
                self.warehouse.purge(table)
            raise

    def _drafts(self, table: Table) -> list[Draft]:
        warehouse = self.warehouse
        if table in STAGING_TABLES:
            decoded_df = self.delivery.decoded(table)
            return write_staging_drafts(
                warehouse, table, decoded_df, self.strict, self.load_id
            )
        staged = StagedStar.from_staging(warehouse)
        events_df = exclude_erased_users(warehouse, staged.events)
        candidates_df = StagedStar(events_df, staged.catalog).candidates(table)
        if self.strict:
            return [write_strict_draft(warehouse, table, candidates_df)]
        return write_validated_drafts(warehouse, table, candidates_df, self.load_id)

    def _target(self, table: Table) -> Warehouse:
        return self.warehouse.once(f"load {self.load_id} of {table.name}")

    def _finished(self, table: Table) -> bool:
        return self._target(table).already_wrote(table)

    def _note_attempt(self, pending_tables: list[Table]) -> None:
        fs = self.warehouse.files
        attempt_no = len(fs.names(self._journal)) + 1
        log.info("load %s, attempt %d", self.load_id, attempt_no)
        entry = json.dumps({"missing": [table.name for table in pending_tables]})
        fs.create_text(f"{self._journal}/attempt-{attempt_no:06d}.json", entry)

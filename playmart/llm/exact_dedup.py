"""Find exact duplicates in an append-only directory of Parquet documents with a stateful stream.

Texts are duplicates if they are identical after removing all whitespace. The stream keeps one state
row per SHA-256 digest in RocksDB, with no TTL. Instead of text, the state stores IDs and locators
(file and row index) for the first document seen and the document to keep. When a digest recurs, the
texts are fetched by locator and compared byte for byte, so a hash collision never causes a document
to be dropped.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.llm.corpus import (
    WHITESPACE_CHARS,
    anti_join_keys,
    null_to_empty,
    semi_join_keys,
)
from playmart.operators.joins import skew_join
from playmart.session import (
    create_file_stream_reader,
    create_scratch_folder,
    materialize,
    settings,
)
from playmart.streaming.job import StreamJob
from playmart.warehouse import Table, Warehouse

_LOCATOR_SCHEMA = "struct<file: string, row: bigint>"

# Each micro-batch appends its documents and updated state rows. Only state rows have `copies` set.
JOURNAL = Table(
    "dedup_journal",
    {
        "digest": "binary",
        "doc_id": "bigint",
        "length": "int",
        "locator": _LOCATOR_SCHEMA,
        "first_locator": _LOCATOR_SCHEMA,
        "copies": "bigint",
    },
)
# Digests shared by more than one distinct text.
COLLISIONS = Table("dedup_collisions", {"digest": "binary"})

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even if nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def remove_whitespace(text: Column | str) -> Column:
    text = null_to_empty(text)
    for char in WHITESPACE_CHARS:
        text = F.replace(text, F.lit(char))
    return text


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the files under `source`, with `doc_id` and `text`, into `warehouse`.

    Files may be added between runs, but existing files must not change. Among duplicates, the text
    with the most code points is kept, with ties broken by the smallest ID (nulls last). Only one of
    several identical rows is kept. A later file can therefore supersede a previously kept document.
    Null text is treated as empty, and other columns are ignored. Map-side aggregation before the
    shuffle keeps frequent digests from causing skew.
    """

    source: str
    warehouse: Warehouse
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process new files every `interval`, or if it is None, all available files and stop."""
        spark = self.warehouse.spark
        parent, sep, name = _escape_glob(self.source.rstrip("/")).rpartition("/")
        reader = create_file_stream_reader(spark).schema(
            self._documents().select("doc_id", "text").schema
        )
        # Braces turn the path into a glob, so the stream accepts a file as well as a directory.
        stream = reader.option("maxFileAge", "100000d").parquet(
            f"{parent}{sep}{{{name}}}"
        )
        job = StreamJob(
            "exact_dedup", JOURNAL, self._journal, self._store, output_mode="update"
        )
        with settings(spark, _ROCKSDB_STATE_CONFIG):
            return job.start(stream, self.warehouse, interval)

    def catch_up(self) -> "ExactDeduplicator":
        self.start().awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each row processed so far.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.
        """
        journal = self.warehouse.read(JOURNAL)
        latest_state = F.max(F.struct("copies", "doc_id", "locator")).alias("state")
        states = journal.where("copies IS NOT NULL").groupBy("digest").agg(latest_state)
        docs = journal.where("copies IS NULL").select("digest", "doc_id", "locator")
        with_state = skew_join(docs, states, ["digest"])
        if self.warehouse.exists(COLLISIONS):
            with_state = self._regrouped(with_state)
        return with_state.select(
            "doc_id",
            F.col("state.doc_id").alias("keep_id"),
            F.col("state.copies").alias("group_size"),
            (F.col("locator") == F.col("state.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows not marked as duplicates, with all their columns."""
        duplicate_locators = materialize(
            self.verdicts().where("NOT kept").select("locator.*")
        )
        docs = self._documents()
        return anti_join_keys(docs, _locator_fields(docs), duplicate_locators)

    def _journal(self, docs: DataFrame) -> DataFrame:
        # Both sides of the union reuse this shuffle, so each text is hashed only once.
        hashed = (
            self._described(_with_locator(docs)).drop("text").repartition("locator")
        )
        by_digest = hashed.withColumn("seen_at", F.current_timestamp()).groupBy(
            "digest"
        )
        first_locator = F.min(F.struct("seen_at", "locator"))["locator"]
        states = by_digest.agg(_dedup_state_agg(), first_locator.alias("first_locator"))
        state_updates = states.select("digest", "state.*", "first_locator")
        return state_updates.unionByName(hashed, allowMissingColumns=True)

    def _store(self, warehouse: Warehouse, batch: DataFrame) -> None:
        """Record any hash collisions in a micro-batch, then commit the batch to the journal.

        Documents with a recurring digest are compared with the first text seen for that digest.
        """
        draft = warehouse.draft(JOURNAL, batch)
        staged = warehouse.read_draft(draft)
        duplicate_states = staged.where("copies > 1")
        candidates = skew_join(
            staged.where("copies IS NULL"),
            duplicate_states.select("digest"),
            ["digest"],
        )
        texts = self._fetch(
            candidates.select("locator.*").union(
                duplicate_states.select("first_locator.*")
            )
        )
        variant_counts = (
            texts.select("digest", "text").distinct().groupBy("digest").count()
        )
        collisions = materialize(variant_counts.where("count > 1"))
        if not collisions.isEmpty():
            warehouse.append(COLLISIONS, collisions)
        warehouse.publish(draft)

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows by text instead of by digest."""
        collisions = self.warehouse.read(COLLISIONS)
        join_keys = [df["digest"]]
        texts = self._fetch(
            semi_join_keys(df, join_keys, collisions).select("locator.*")
        )
        resolved = skew_join(
            texts, texts.groupBy("text").agg(_dedup_state_agg()), ["text"]
        )
        return anti_join_keys(df, join_keys, collisions).union(
            resolved.select(*df.columns)
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Load, normalize and hash the documents at `locators`, reading only the files needed."""
        locators = materialize(locators)
        files = [
            unquote(row.file) for row in locators.select("file").distinct().collect()
        ]
        docs = (
            self._documents(*files) if files else self._documents().where(F.lit(False))
        )
        with_locators = _with_locator(docs)
        join_keys = [with_locators["locator.file"], with_locators["locator.row"]]
        return self._described(semi_join_keys(with_locators, join_keys, locators))

    def _described(self, docs: DataFrame) -> DataFrame:
        derived_cols = {
            "length": F.length(null_to_empty("text")),
            "text": remove_whitespace("text"),
        }
        return docs.withColumns(derived_cols).withColumn(
            "digest", self.digest(F.col("text"))
        )

    def _documents(self, *files: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(
            *map(_escape_glob, files or [self.source])
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `docs` without exact duplicates.

    Locators refer to files, so any input other than a plain Parquet scan is first written to a
    scratch directory.
    """
    source = _get_scan_directory(docs)
    if source is None:
        source = create_scratch_folder(docs.sparkSession, "documents")
        docs.write.mode("append").parquet(source)
    return (
        ExactDeduplicator(source, Warehouse.open(docs.sparkSession))
        .catch_up()
        .kept_documents()
    )


def _dedup_state_agg() -> Column:
    """Aggregate a duplicate group into its row count and the kept document's ID and locator."""
    survivor = F.min(
        F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "locator")
    )
    fields = (survivor[name].alias(name) for name in ("doc_id", "locator"))
    return F.struct(F.count("*").alias("copies"), *fields).alias("state")


def _with_locator(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "text", F.struct(*_locator_fields(docs)).alias("locator")
    )


def _locator_fields(docs: DataFrame) -> list[Column]:
    """Return the `file` and `row` locator columns.

    Paths are normalized because streaming and batch reads format URIs without a host differently.
    """
    metadata = docs.metadataColumn("_metadata")
    file_path = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return [file_path.alias("file"), metadata["row_index"].alias("row")]


def _escape_glob(path: str) -> str:
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def _get_scan_directory(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a full, untransformed Parquet scan, otherwise None."""
    files = set(docs.inputFiles())
    directories = {unquote(file.rpartition("/")[0]) for file in files}
    is_scan = docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    if (
        not is_scan
        or len(directories) != 1
        or not all(file.endswith(".parquet") for file in files)
    ):
        return None
    source = unquote(*files) if len(files) == 1 else directories.pop()
    full_scan = docs.sparkSession.read.parquet(_escape_glob(source))
    return (
        source
        if set(full_scan.inputFiles()) == files and full_scan.schema == docs.schema
        else None
    )

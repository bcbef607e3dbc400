"""Queries that run the operators with production settings on the tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.archive import WarcArchive
from playmart.llm.corpus import read_table, table_path, word_count
from playmart.llm.embedding_dedup import find_embedding_duplicates
from playmart.llm.exact_dedup import ExactDeduplicator
from playmart.llm.mixing import assign_cyclic_weights, mix_sources
from playmart.llm.near_dedup import find_near_duplicate_groups
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import train_quality_model
from playmart.llm.token_counts import count_tokens
from playmart.llm.token_ids import tokenize_into_pieces
from playmart.llm.toxicity import train_toxicity_model
from playmart.llm.training import is_in_fold
from playmart.session import create_scratch_folder, materialize
from playmart.warehouse import Warehouse

# Decision threshold: classifiers predict label 1 at or above this score.
MIN_SCORE = 0.7
# For each label, the number of folds and the fold held out from training.
HOLDOUT_FOLDS = {"toxic": (3, 1), "quality": (4, 2)}
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _predict(docs, "toxic", model.score(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _predict(docs, "quality", model.score(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a reweighted, corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_duplicates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. With a `location`, only new files are processed."""
    deduplicator = ExactDeduplicator(
        table_path(data_dir, "documents"), Warehouse.open(spark, location)
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read them back."""
    archive = WarcArchive(spark, create_scratch_folder(spark, "archive"))
    archive.add_pages(read_table(spark, data_dir, "pages"), revisit_bytes=1000)
    return archive.pages()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, _tokenizer(tokenizer_dir, COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, similarity >= 0.8)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def training_labels(spark: SparkSession, data_dir: str, label_name: str) -> DataFrame:
    """Return `doc_id` and the `label_name` column as `label`, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(
        ~is_in_fold(*HOLDOUT_FOLDS[label_name])
    )
    return labels.select("doc_id", F.col(label_name).alias("label"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with their CRC32 checksum."""
    tokenizer_path = _tokenizer(tokenizer_dir, PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def _predict(docs: DataFrame, label_name: str, score: Column) -> DataFrame:
    scored = docs.select(
        "doc_id",
        is_in_fold(*HOLDOUT_FOLDS[label_name]).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but
the last return documents with the input schema unchanged. Every stage handles nulls, empty
texts, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.corpus import nest_rows, read_table, unnest_rows, word_count
from playmart.llm.exact_dedup import drop_exact_duplicates
from playmart.llm.mixing import assign_cyclic_weights, mix_sources, replicate_documents
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.quality import train_quality_model
from playmart.llm.queries import (
    MIN_SCORE,
    SOURCE_WEIGHTS,
    packing_manifest,
    training_labels,
)
from playmart.llm.texts import limit_arrow_batch_size
from playmart.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and empty documents using a classifier trained on the corpus labels.

    If there are no labelled documents to train on, the input is returned unfiltered.
    """
    limit_arrow_batch_size(spark)
    corpus = read_table(spark, sf_dir, "documents")
    model = train_quality_model(corpus, training_labels(spark, sf_dir, "quality"))
    return docs.where(model.score(docs) >= MIN_SCORE) if model.examples else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Null counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null text counts as empty."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, 0 to 3 times each, to match the target source weights.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    sized_docs = nest_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    return unnest_rows(
        replicate_documents(
            mix_sources(sized_docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all rows, including duplicates. Null text yields only EOS."""
    limit_arrow_batch_size(spark)
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

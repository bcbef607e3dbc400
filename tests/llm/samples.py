"""Small test corpora. All words, insults, pages and corrupted texts here are synthetic."""

import itertools
import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "dor", "ni", "pel", "sha", "o"]
WORDS = [
    "".join(word) for n in (1, 2, 3) for word in itertools.product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(WORDS) + 1))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "  two  spaces   and a trailing one ",
    "<s> special </s> <unk> <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "it's, they'LL; 'tis 12345 3.14 a1b2 snake_case (x)+[y]",
    "▁ marks▁▁ nul\x00 no break é ́ J̌ İstanbul ΟΔΟΣ ÀÿßŸ×÷ ﬁ",
    "日本語のテキスト 한국어 \U0001f600\U0001f9ec \U0010fffd",
    " " * 1500 + "a" * 1500 + "!" * 700,
    "thequickbrownfox" * 200,
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words))


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (n, text, "xx", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts))


def append_data_file(folder: Path, schema: str, rows: Iterable[Sequence]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{len(os.listdir(folder))}.parquet"
    pq.write_table(table(schema, rows), path, row_group_size=50)
    return str(folder)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots

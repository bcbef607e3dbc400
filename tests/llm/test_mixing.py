"""Check apportionment against a sequential reference and sampled sizes against source targets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    apportion_sainte_lague,
    replicate_documents,
)
from playmart.llm.queries import source_mix
from tests.comparing import get_executed_plan, get_partition_sizes, collect_sorted_rows
from tests.llm.samples import DOCUMENT_SCHEMA, append_data_file, make_df

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_apportionment(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * allocated[party] + 1),
            )
        ] += 1
    return allocated


def test_sainte_lague_apportionment_matches_reference(spark):
    rng = Random(1)
    cases = [
        ([53_000, 24_000, 23_000], 7),
        ([0, 0], 3),
        ([5, 5, 5], 4),
        ([999] + [1] * 40, 500),
    ]
    for _ in range(60):
        votes = [
            rng.randrange(10 ** rng.randrange(5)) for _ in range(rng.randint(1, 12))
        ]
        cases.append((votes, rng.randrange(300)))
    rows = [
        (case_id, party, count, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party, count in enumerate(votes)
    ]
    parties_df = make_df(
        spark, "house int, party int, votes bigint, seats bigint", rows
    )
    quotas = [
        row.quota
        for row in sorted(
            apportion_sainte_lague(parties_df, ["house"], "party").collect()
        )
    ]
    assert quotas[:3] == [3, 2, 2]
    assert quotas == [
        quota for case in cases for quota in reference_apportionment(*case)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tmp_path):
    """The weights are 5, 2, 1, 5 and 2. Source "a" exceeds its cap only after redistribution."""
    counts = {"B": 1, "a": 7, "b": 90, "é": 0, None: 2}
    texts = [
        (source, "w w\t" * 100)
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [("é", None), ("é", " \n"), ("b", "")]
    rows = [
        (n // 2 or None, text, None, source, 0)
        for n, (source, text) in enumerate(texts)
    ]
    append_data_file(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    mixed_df = source_mix(spark, str(tmp_path))
    assert "Python" not in get_executed_plan(mixed_df)

    targets = {"B": 300, "a": 2100, "b": 7000, "é": 0, None: 600}
    sampled_sizes = Counter()
    for row in (mixed_rows := mixed_df.collect()):
        assert (
            row.source_size == 100 * counts[row.source]
            and 0 <= row.taken <= 3 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.taken
    assert len(mixed_rows) == len(rows) and sampled_sizes == pytest.approx(
        targets, abs=32
    )


def test_skewed_source_spans_partitions_and_sampling_is_deterministic_per_seed(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(4000).selectExpr(
        "id doc_id",
        "string(IF(id % 4 < 3, 2, id % 3)) source",
        "1 + id % 97 size",
        "0 slot",
    )

    def run_mix(df, seed=0):
        return mix_sources(
            df, assign_cyclic_weights(df, [2, 1, 4]), shard_size=4000, seed=seed
        )

    mixed_df = run_mix(docs_df.withColumn("taken", F.lit("old")))
    assert max(get_partition_sizes(mixed_df)) < 1500
    rows = collect_sorted_rows(mixed_df)
    assert (
        rows
        == collect_sorted_rows(run_mix(docs_df.repartition(5)))
        != collect_sorted_rows(run_mix(docs_df, seed=1))
    )
    for source, target in {(row[1], row[-2]) for row in rows}:
        assert sum(row[-1] for row in rows if row[1] == source) == pytest.approx(
            target, abs=64
        )
    assert sum(row[-1] % row[2] > 0 for row in rows) < 110


def test_replication_rounds_fractional_copies_half_up(spark):
    rows = [(1, 10, 30), (2, 10, 15), (3, 10, 4), (4, 0, 0), (5, None, 0)]
    replicated_df = replicate_documents(
        make_df(spark, "doc_id int, size int, taken int", rows)
    )
    assert sorted(row.doc_id for row in replicated_df.collect()) == [1, 1, 1, 2, 2]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)], [(1, "unweighted", 50)]])
def test_samples_nothing_for_empty_input_null_size_or_unweighted_source(spark, rows):
    weights_df = make_df(spark, "source string, weight double", [("a", 1.0)])
    mixed_df = mix_sources(make_df(spark, SIZED_DOCUMENT_SCHEMA, rows), weights_df)
    assert mixed_df.select("target", "taken").collect() == [(0.0, 0)] * len(rows)

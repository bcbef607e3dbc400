"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Verification runs in two phases, so that a large cluster of near duplicates costs about one
comparison per member. Each text is first compared with the top-ranked pivot of its buckets. Any
texts in a bucket that are still unlinked are then compared with all other members of that bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.candidates import (
    LEFT,
    RIGHT,
    select_leaders,
    compare_candidate_pairs,
    factorize_nodes,
    assign_bucket_pivots,
    with_connected_components,
    with_leaders,
)
from playmart.llm.corpus import (
    nest_rows,
    content_hash,
    anti_join_keys,
    unnest_rows,
    semi_join_keys,
)
from playmart.llm.probminhash import WeightedShingles, probability_jaccard
from playmart.llm.ragged import lengths_to_offsets
from playmart.llm.texts import mix64, over_texts, sanitize_utf8
from playmart.operators.rows import with_unique_ids
from playmart.session import materialize

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-9
# Minimum size in bytes counted per text, which bounds a tile's row count as well as its size.
_MIN_LOAD = 2048
_TILE_BYTES = 2**20


@dataclass(frozen=True)
class ShingleMatcher:
    """Matches texts whose `width`-word shingles have a similarity of at least `threshold`.

    Texts are split on whitespace and lowercased. The false negative rate at similarity s is
    (1 - s^band_size)^bands: by default 5e-6 at 0.8, and 6e-9 at 0.85. Pairs below the threshold
    never match. A text with fewer than `width` words is treated as a single shingle.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 40
    band_size: int = 6

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return one LSH bucket key per signature band for each text; empty if it has no words."""
        shingles = WeightedShingles.of(texts, self.width)
        has_words = shingles.hashes.lengths > 0
        signatures = shingles.signatures(self.bands * self.band_size)[has_words]
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for slots in np.split(signatures, self.band_size, axis=1):
            keys = mix64(keys + slots)
        offsets = lengths_to_offsets(has_words * self.bands)
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def are_similar(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        left, right = (
            WeightedShingles.of(texts, self.width)
            for texts in (left_texts, right_texts)
        )
        similarities = [
            probability_jaccard(left[i], right[i]) for i in range(len(left_texts))
        ]
        return np.array(similarities) >= self.threshold - _TOLERANCE

    def link_cell(self, cell: pa.Table) -> pa.Table:
        """Union the cell's leaders that have similar texts, returning an edge per non-root leader.

        Skips pairs that are already in the same component, and pairs whose shared weight, an upper
        bound on the similarity, is below the threshold.
        """
        shingles = WeightedShingles.of(cell["content"].combine_chunks(), self.width)
        shingle_ids = shingles.hashes.holding(
            np.unique(shingles.hashes.values, return_inverse=True)[1]
        )
        leaders = cell["leader"].combine_chunks().dictionary_encode()
        leader_ids = leaders.indices.to_numpy()
        roots = np.arange(len(leaders.dictionary))
        roles = cell["role"].to_numpy()
        pivot_ids = factorize_nodes(cell["pivot"])
        pending = roles & RIGHT > 0
        row_weights = np.zeros(len(shingle_ids.values))
        min_similarity = self.threshold - _TOLERANCE
        for row in np.flatnonzero((roles & LEFT > 0) & ~cell["settled"].to_numpy()):
            pending[row] = False
            disconnected = roots[leader_ids] != roots[leader_ids[row]]
            candidates = np.flatnonzero(
                pending & disconnected & (pivot_ids == pivot_ids[row])
            )
            candidate_weights = shingle_ids.holding(shingles.weights).take(candidates)
            row_weights[shingle_ids.values[shingle_ids.span(row)]] = shingles[row][1]
            shared_weights = np.minimum(
                row_weights[shingle_ids.take(candidates).values],
                candidate_weights.values,
            )
            row_weights[shingle_ids.values[shingle_ids.span(row)]] = 0
            for candidate in candidates[
                candidate_weights.holding(shared_weights).reduced() >= min_similarity
            ]:
                row_root = roots[leader_ids[row]]
                candidate_root = roots[leader_ids[candidate]]
                if (
                    row_root != candidate_root
                    and probability_jaccard(shingles[row], shingles[candidate])
                    >= min_similarity
                ):
                    roots[roots == row_root] = candidate_root
        edges = pa.table(
            {"node": leaders.dictionary, "root": leaders.dictionary.take(roots)}
        )
        return edges.filter(roots != np.arange(len(roots)))


def find_near_duplicate_groups(
    docs: DataFrame,
    matcher: ShingleMatcher = ShingleMatcher(),
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `component_id` (the group's minimum id), `group_size` and `kept` per row.

    A text without words matches only identical texts, and null is treated as empty. Duplicate rows
    share a group, while different texts with the same id are separate documents. Exactly one row
    per group is kept, preferring non-null ids. Other columns are ignored. Each task compares at
    most two tiles of about `tile_bytes` of text at a time.
    """
    clustered = _cluster_documents(docs, matcher, tile_bytes)
    return clustered.select("doc_id", "component_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, matcher: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns."""
    duplicates = _cluster_documents(docs, matcher, _TILE_BYTES).where("group_size > 1")
    doc_stats = duplicates.groupBy("node", "doc_id").agg(
        F.count("*").alias("copies"), F.some("kept").alias("kept")
    )
    affected = materialize(doc_stats.where("copies > 1 OR NOT kept"))
    join_keys = [content_hash(docs["text"]), docs["doc_id"]]
    unaffected = anti_join_keys(docs, join_keys, affected.select("node", "doc_id"))
    kept_copies = semi_join_keys(
        docs, join_keys, affected.where("kept").select("node", "doc_id")
    )
    canonical_row = F.min_by("row", F.to_json("row")).alias("row")
    return unaffected.union(
        unnest_rows(
            nest_rows(kept_copies, node=join_keys[0]).groupBy("node").agg(canonical_row)
        )
    )


def _cluster_documents(
    docs: DataFrame, matcher: ShingleMatcher, tile_bytes: int
) -> DataFrame:
    texts = docs.select("doc_id", content_hash("text").alias("node"), "text")
    buckets = over_texts(matcher.buckets, "array<bigint>", "text").alias("buckets")
    sketches = with_unique_ids(texts.select("doc_id", "node", buckets), "serial")
    members = materialize(assign_bucket_pivots(sketches).drop("table").distinct())
    candidate_texts = semi_join_keys(
        texts, [texts["node"]], materialize(members.select("node").distinct())
    )
    contents = materialize(
        candidate_texts.select(
            "node", sanitize_utf8("text").alias("content")
        ).distinct()
    )

    are_similar = partial(over_texts, matcher.are_similar, "boolean")
    load_bytes = F.greatest(F.octet_length("content"), F.lit(_MIN_LOAD))
    leaders = select_leaders(members, contents, are_similar, load_bytes)
    members_with_leaders = with_leaders(members, leaders)
    edge_schema = "node binary, root binary"
    pairwise_edges = compare_candidate_pairs(
        members_with_leaders, contents, matcher.link_cell, edge_schema, tile_bytes
    )
    edges = leaders.select("node", "leader").union(pairwise_edges)
    return with_connected_components(sketches.drop("buckets"), edges, "doc_id")

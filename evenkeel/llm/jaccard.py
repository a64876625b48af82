"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Apply prefix filtering: two similar sets share one of their rarest shingles (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). Every set with such a shingle
   is assigned to the block of the first set containing it, so a cluster of near duplicates
   produces a few blocks instead of a list of pairs.
3. Split blocks into size-banded tiles, where popcounts of hashed bitmaps give an upper bound on
   each pair's overlap.
4. Shuffle and intersect sorted shingle arrays only for sets that still have a candidate match.

No step introduces false negatives. Shingles are compared by 64-bit hashes, so the overlap of two
documents with n shingles each is overcounted with a probability of about n * n / 2 ** 64.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, min_by

from evenkeel.llm import tiles
from evenkeel.llm.documents import id_sort_key, row_key, lookup_by_row_key
from evenkeel.llm.signatures import (
    OVERLAP_PER_EXTRA_TOKEN,
    build_frequency_sketch,
    compute_signatures,
    build_shingle_arrays,
)
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize, materialize_and_cleanup


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    A text shorter than ``width`` words forms a single shingle. A null text or one without words has
    no shingles and never matches. Each row is a separate document, even with duplicate or null ids.

    ``tile_shingles`` limits how many shingles a task holds in memory, and shingle frequencies are
    estimated with ``2 ** sketch_bits`` counters. Both affect performance only.
    """

    width: int = 5
    percent: int = 75
    tile_shingles: int = 2_000_000
    sketch_bits: int = 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive and the percentage from 1 to 100"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` per row.

        The component id is the smallest document id in the connected component, and exactly one of
        its rows with that id is kept. Only enough edges to connect each component are verified,
        which avoids quadratic cost on large clusters of near duplicates.
        """
        compute = partial(self._components, documents)
        return materialize_and_cleanup(
            documents.sparkSession, compute, "jaccard-groups"
        )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct shingle sets and each document's set membership.

        A set is identified by its smallest document id. Each edge appears once as
        ``(left_id, right_id, jaccard)``. Membership rows are ``(doc_id, set_id)``, with a null
        ``set_id`` for a text without words.
        """
        rows, sets, members = self._candidates(documents)
        single_slice_candidates = self._screened(
            tiles.build_slice_tiles(members.filter("slices = 1"))
        )
        multi_slice = members.filter("slices > 1").withColumn("label", col("node"))
        candidates = single_slice_candidates.union(
            self._screened(tiles.build_cross_slice_tiles(multi_slice))
        )
        arrays = self._arrays(documents, sets, candidates.select("node"))
        verified_pairs = tiles.verify_candidate_pairs(
            candidates, arrays, self.percent, spanning=False
        )
        pairs = materialize(verified_pairs.distinct(), "jaccard-links")
        for side in ("node", "partner"):
            endpoints = sets.select("node", "row_key.doc_id", "size").toDF(
                side, f"{side}_id", f"{side}_n"
            )
            pairs = lookup_join(pairs, endpoints, [side])
        edges = pairs.selectExpr(
            "if(partner_id < node_id, partner_id, node_id) AS left_id",
            "if(partner_id < node_id, node_id, partner_id) AS right_id",
            "overlap / (node_n + partner_n - overlap) AS jaccard",
        )
        set_ids = sets.selectExpr("fingerprint", "row_key.doc_id AS set_id")
        membership = lookup_join(rows, set_ids, ["fingerprint"], "left")
        return edges, membership.select("row_key.doc_id", "set_id")

    def _components(self, documents: DataFrame) -> DataFrame:
        rows, sets, members = self._candidates(documents)
        multi_slice = members.filter("slices > 1")
        candidates = self._screened(tiles.build_slice_tiles(members))
        arrays = self._arrays(
            documents, sets, candidates.select("node").union(multi_slice.select("node"))
        )
        edges = tiles.verify_candidate_pairs(
            candidates, arrays, self.percent, spanning=True
        )
        roots = connected_components(edges, "node", "partner")
        if not multi_slice.isEmpty():
            labelled = materialize(
                _with_component_labels(multi_slice, roots), "jaccard-labelled"
            )
            candidates = self._screened(tiles.build_cross_slice_tiles(labelled))
            edges = tiles.verify_candidate_pairs(
                candidates, arrays, self.percent, spanning=True
            )
            roots = connected_components(
                roots.union(edges.drop("overlap")), "node", "root"
            )

        labelled_sets = _with_component_labels(
            sets.select("node", "fingerprint", "row_key.doc_id"), roots
        )
        representatives = labelled_sets.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            min_by("node", id_sort_key()).alias("first_node"),
        )
        set_components = lookup_join(
            labelled_sets, materialize(representatives, "jaccard-components"), ["label"]
        )
        lookup = materialize(
            set_components.drop("label", "node", "doc_id"), "jaccard-classes"
        )
        return lookup_join(rows, lookup, ["fingerprint"], "left").selectExpr(
            "row_key.doc_id",
            "size AS n_shingles",
            "if(size = 0, row_key.doc_id, component_id) AS component_id",
            "size = 0 OR node = first_node AS kept",
            "row_key",
        )

    def _candidates(
        self, documents: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set fingerprint, the distinct sets, and their comparison cells."""
        texts = documents.select(row_key(), "text")
        sketch = build_frequency_sketch(texts, self.width, self.sketch_bits)
        signatures = with_row_ids(
            compute_signatures(texts, self.width, self.percent, sketch), "node"
        )
        id_order = [asc_nulls_last("row_key.doc_id"), "node"]
        deduplicated = bottom_k_per_key(
            signatures.filter("size > 0"), ["fingerprint"], id_order, 1
        )
        sets = materialize(deduplicated.drop("place"), "jaccard-sets")
        members = materialize(self._blocks(sets), "jaccard-blocks")
        cells = tiles.assign_cells(members, self.percent, self.tile_shingles)
        return signatures.select("node", "row_key", "size", "fingerprint"), sets, cells

    def _blocks(self, sets: DataFrame) -> DataFrame:
        """Assign sets, with size and bitmap, to blocks so every similar pair shares a ``block``.

        The smaller set of a pair allows fewer unmatched shingles, so blocks use a shorter indexing
        prefix. If the smaller set has k extra prefix tokens, the two prefixes share at least k + 1
        shingles (Wang et al., "Can We Beat the Prefix Filtering?", 2012), which prunes sets that
        match others only on boilerplate.
        """

        def extra_tokens_sql(size: str) -> str:
            return f"{size} * {self.percent} DIV {100 * OVERLAP_PER_EXTRA_TOKEN}"

        index_prefix_length = f"size * {100 - self.percent} DIV {100 + self.percent} + 1 + {extra_tokens_sql('size')}"
        index_tokens = sets.selectExpr(
            "node", f"explode(slice(prefix, 1, int({index_prefix_length}))) AS token"
        )
        token_blocks = index_tokens.groupBy("token").agg(F.min("node").alias("block"))
        probe_tokens = sets.selectExpr("node", "explode(prefix) AS token")
        joined = lookup_join(
            probe_tokens, token_blocks.hint("merge"), ["token"]
        ).filter("node != block")
        endpoints = joined.selectExpr("block", "explode(array(node, block)) AS node")
        block_matches = materialize(
            value_counts(endpoints, ["block", "node"]), "jaccard-meetings"
        )

        match_counts = block_matches.groupBy("node").agg(F.sum("n").alias("meetings"))
        sets_with_counts = sets.select("node", "size", "bitmap").join(
            match_counts, "node"
        )
        min_partner_size = f"(size * {self.percent} DIV 100)"
        candidates = sets_with_counts.filter(
            f"meetings > {extra_tokens_sql(min_partner_size)}"
        ).drop("meetings")
        return lookup_join(block_matches.drop("n"), candidates, ["node"])

    def _screened(self, tile_members: DataFrame) -> DataFrame:
        return materialize(tiles.screen(tile_members, self.percent), "jaccard-seats")

    def _arrays(
        self, documents: DataFrame, sets: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Recompute the sorted shingle arrays of the sets in ``nodes`` from their texts."""
        lookup_keys = sets.select("node", "row_key").join(nodes.distinct(), "node")
        texts = documents.select(row_key(), "text")
        matched_texts = lookup_by_row_key(
            texts, materialize(lookup_keys, "jaccard-wanted")
        )
        return materialize(
            build_shingle_arrays(matched_texts, self.width), "jaccard-arrays"
        )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = lookup_join(df, roots, ["node"], "left")
    return with_roots.withColumn("label", coalesce("root", "node")).drop("root")

"""Group near-duplicate documents using bottom-k MinHash sketches (Broder 1997; Cohen and Kaplan, PODC 2007).

1. Hash shingles with a single hash function and keep the k smallest values per document. Deduplicate identical sets.
2. Apply prefix filtering: similar documents share most of their sketches, so they share one of each sketch's rarest
   values. Only those enter the inverted index, so common lines and passages do not pair up unrelated documents.
3. Pick a leader for each posting list, and merge lists with the same leader into a candidate group (a "crowd").
   Every candidate pair appears in at least one candidate group.
4. Count sketch overlaps within each candidate group and prune members ruled out by the union sketches. Fetch text only
   for the remaining members, and link them by the exact Jaccard similarity of their shingle sets.
5. Emit one edge per member rather than all pairs, then compute connected components to get the final groups.

A large candidate group is hash-partitioned into tiles, with the leader replicated to each. This resolves all members of
the leader's component at linear cost. Only the unresolved members are then compared with the rest of the candidate
group, one pair of tiles at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.llm.rows import document_key, text_or_empty, unwrap_rows, wrap_rows
from starmere.llm.shingle_sets import (
    SKETCH_TYPE,
    ShingleSimilarity,
    label_connected_components,
)
from starmere.llm.tasks import apply_text_udf, eager_shuffle_cleanup
from starmere.operators.components import connected_components
from starmere.operators.skew import Lookup, lookup_join
from starmere.settings import Threshold
from starmere.storage.scratch import ScratchDirectory

# Approximate number of documents per tile. A long document counts as several.
TILE_DOCUMENTS = Threshold("spark.starmere.llm.tileDocuments", 1000)

_SHINGLES_PER_DOCUMENT = 1000


def find_near_duplicate_groups(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Text is split on whitespace and ASCII-lowercased. `component_id` is the smallest ID in the connected component, and
    the document with that ID is kept. Null, empty and blank texts never match. Neither do rows with a null ID, which
    are kept and have no component. Rows that share an ID are separate documents, and duplicate rows are all returned.
    Shingles are identified by 64-bit hashes.
    """
    return _build_groups(documents, similarity).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, unchanged.

    Matching rows with the same ID and text are deduplicated to one row.
    """
    is_eligible = F.col("component_id").isNotNull() & (F.col("n_shingles") > 0)
    row_counts = (
        _build_groups(documents, similarity)
        .filter(is_eligible)
        .groupBy("document", "kept")
        .count()
    )
    duplicate_lookup = Lookup(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count"),
        ["document"],
    )
    rows = wrap_rows(documents, document=document_key())
    deduplicated = (
        duplicate_lookup.join(rows)
        .filter("kept")
        .groupBy("document")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unwrap_rows(
        duplicate_lookup.join(rows, "left_anti").unionByName(deduplicated)
    )


def with_original_id(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Add or replace `original_id`: the ID that `find_near_duplicate_groups` keeps instead, or null for kept rows."""
    duplicates = (
        _build_groups(documents, similarity)
        .filter(~F.col("kept"))
        .select("document", "component_id")
        .distinct()
    )
    joined = lookup_join(
        wrap_rows(documents, document=document_key()), duplicates, ["document"], "left"
    )
    return unwrap_rows(joined, original_id=F.col("component_id"))


def _build_groups(documents: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Assign each document to a component. `member` is a surrogate row ID that keeps the inverted index narrow."""
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    sketches = texts.select(
        "document",
        apply_text_udf(similarity.sketches, SKETCH_TYPE, F.col("text")).alias("set"),
    )
    is_eligible = F.col("document.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with ScratchDirectory(spark) as scratch, eager_shuffle_cleanup(spark):
        rows = scratch.keep(
            sketches.select("document", "set.*").withColumns(
                {
                    "digest": F.when(is_eligible, F.col("digest")),
                    "member": F.monotonically_increasing_id(),
                }
            )
        )
        shingle_sets = rows.filter(F.col("digest").isNotNull())
        canonical_lookup = Lookup(
            shingle_sets.groupBy("digest")
            .agg(
                F.min(F.struct("document", "member")).alias("first"),
                F.count("*").alias("copies"),
            )
            .filter(F.col("copies") > 1)
            .drop("copies"),
            ["digest"],
            scratch,
        )
        distinct_sets = (
            canonical_lookup.join(shingle_sets, "left")
            .filter(F.col("member") == F.coalesce("first.member", "member"))
            .select("member", "document", "n_shingles", "sketch")
        )
        components = _SimilaritySearch(
            distinct_sets, texts, similarity, scratch
        ).components()

        nodes = canonical_lookup.join(rows.drop("sketch"), "left").select(
            "document",
            "n_shingles",
            F.coalesce("first.document", "document").alias("node"),
        )
        component_id = F.coalesce("component.doc_id", "node.doc_id")
        return ScratchDirectory(spark).keep(
            lookup_join(nodes, components, ["node"], "left", scratch=scratch).select(
                "document",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
            )
        )


class _SimilaritySearch:
    """Similarity self-join over distinct shingle sets."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: ShingleSimilarity,
        scratch: ScratchDirectory,
    ):
        self._sketches = sketches
        self._texts = texts
        self._similarity = similarity
        self._scratch = scratch
        self._tile_documents = TILE_DOCUMENTS.get(texts.sparkSession)

    def components(self) -> DataFrame:
        candidate_groups = self._scratch.keep(self._crowds())
        large_groups, metrics = self._scratch.keep_measured(
            candidate_groups.groupBy("leader")
            .agg(self._tiles_for(F.lit(True)).alias("tiles"))
            .filter(F.col("tiles") > 1)
        )
        if not metrics["rows"]:
            return connected_components(
                self._links(candidate_groups.withColumn("tile", F.lit(0))),
                "node",
                "other",
            )

        with_tile_counts = self._scratch.keep(
            lookup_join(
                candidate_groups,
                large_groups,
                ["leader"],
                "left",
                scratch=self._scratch,
            )
        )
        num_tiles = F.coalesce("tiles", F.lit(1))
        assigned_tiles = F.when(
            F.col("member") == F.col("leader"), _index_range(num_tiles)
        ).otherwise(F.array(_tile_index(num_tiles)))
        edges = self._scratch.keep(
            self._links(with_tile_counts.withColumn("tile", F.explode(assigned_tiles)))
        )
        partial_components = connected_components(edges, "node", "other")
        remaining_edges = self._links(
            self._unsettled_tiles(
                with_tile_counts.filter(F.col("tiles").isNotNull()), partial_components
            )
        )
        return connected_components(
            partial_components.toDF("node", "other").unionByName(remaining_edges),
            "node",
            "other",
        )

    def _crowds(self) -> DataFrame:
        """Return the `member` rows of each `leader`'s candidate group.

        The leader of a posting list is the member with the fewest unshared sketch values.
        """
        sketch_size = self._similarity.sketch_size
        min_shared = self._similarity.least_shared
        entries = self._sketches.select(
            "member", "n_shingles", F.explode("sketch").alias("value")
        )
        frequencies = entries.groupBy("value").count().filter(F.col("count") > 1)
        num_values = F.least("n_shingles", F.lit(sketch_size))
        overlap_slack = F.size("shared") - F.ceil(num_values * min_shared / sketch_size)
        postings = self._scratch.keep(
            lookup_join(entries, frequencies, ["value"], scratch=self._scratch)
            .groupBy("member", "n_shingles")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                    "shared"
                )
            )
            .filter(overlap_slack >= 0)
            .select(
                "member",
                "n_shingles",
                (num_values - F.size("shared")).alias("own_values"),
                F.explode(F.slice("shared", 1, (overlap_slack + 1).cast("int"))).alias(
                    "value"
                ),
            )
        )
        leaders = (
            postings.groupBy("value")
            .agg(
                F.min(F.struct("own_values", "member"))["member"].alias("leader"),
                F.count("*").alias("length"),
            )
            .filter(F.col("length") > 1)
            .drop("length")
        )
        with_leaders = lookup_join(postings, leaders, ["value"], scratch=self._scratch)
        return with_leaders.select("leader", "member", "n_shingles").distinct()

    def _unsettled_tiles(
        self, candidate_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Pair each tile of members outside their leader's component with every tile in the candidate group."""
        nodes = self._sketches.select("member", F.col("document").alias("node"))
        member_components = nodes.join(components, "node").select("member", "component")
        with_components = lookup_join(
            candidate_groups,
            member_components,
            ["member"],
            "left",
            scratch=self._scratch,
        )
        leader_components = with_components.filter(
            F.col("member") == F.col("leader")
        ).select("leader", F.col("component").alias("leading"))
        is_resolved = (F.col("component") == F.col("leading")).eqNullSafe(True)
        members = self._scratch.keep(
            lookup_join(
                with_components, leader_components, ["leader"], scratch=self._scratch
            ).select("leader", "member", "n_shingles", is_resolved.alias("is_settled"))
        )
        tile_counts = members.groupBy("leader").agg(
            self._tiles_for(~F.col("is_settled")).alias("open"),
            self._tiles_for(F.col("is_settled")).alias("settled"),
        )
        unresolved_tiles = F.col("open")
        resolved_tiles = F.col("settled")
        member_tile = F.when(
            F.col("is_settled"), unresolved_tiles + _tile_index(resolved_tiles)
        ).otherwise(_tile_index(unresolved_tiles))
        paired_tiles = _index_range(
            F.when(F.col("is_settled"), unresolved_tiles).otherwise(
                unresolved_tiles + resolved_tiles
            )
        )
        return (
            lookup_join(
                members,
                tile_counts.filter(unresolved_tiles > 0),
                ["leader"],
                scratch=self._scratch,
            )
            .select(
                "leader",
                "member",
                member_tile.alias("own"),
                F.explode(paired_tiles).alias("partner"),
            )
            .withColumn(
                "tile",
                F.xxhash64(F.least("own", "partner"), F.greatest("own", "partner")),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges that span each connected component of near-duplicates within a tile."""
        similarity = self._similarity
        key_type = self._texts.schema["document"].dataType.simpleString()

        def prune_candidates(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("member")
            sketches = [sketch.values.to_numpy() for sketch in tile["sketch"]]
            labels = label_connected_components(
                similarity.could_be_linked(sketches, tile["n_shingles"].to_numpy())
            )
            candidates = tile.select(["leader", "tile", "document"]).append_column(
                "first", tile["member"].take(labels)
            )
            return candidates.filter(np.bincount(labels)[labels] > 1)

        def verify_candidates(candidates: pa.Table) -> pa.Table:
            candidates = candidates.take(
                pc.sort_indices(pc.struct_field(candidates["document"], "doc_id"))
            )
            labels = label_connected_components(
                similarity.are_linked(
                    similarity.sets(candidates["text"].combine_chunks())
                )
            )
            edges = pa.table(
                {
                    "node": candidates["document"],
                    "other": candidates["document"].take(labels),
                }
            )
            return edges.filter(labels != np.arange(len(labels)))

        tile_assignments = tiles.select(
            "member", "leader", F.col("tile").cast("bigint")
        )
        candidates = (
            lookup_join(
                self._sketches, tile_assignments, ["member"], scratch=self._scratch
            )
            .groupBy("leader", "tile")
            .applyInArrow(
                prune_candidates,
                f"leader bigint, tile bigint, document {key_type}, first bigint",
            )
        )
        return (
            lookup_join(self._texts, candidates, ["document"], scratch=self._scratch)
            .distinct()
            .groupBy("leader", "tile", "first")
            .applyInArrow(verify_candidates, f"node {key_type}, other {key_type}")
        )

    def _tiles_for(self, condition: Column) -> Column:
        document_weight = F.least(
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT),
            F.lit(self._tile_documents),
        )
        return F.ceil(
            F.sum(F.when(condition, document_weight).otherwise(0))
            / self._tile_documents
        )


def _tile_index(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("member"), num_tiles)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)

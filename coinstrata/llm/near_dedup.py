"""Near-duplicate detection with bottom-k MinHash sketches.

Shingles are hashed with a single function, and a document's sketch is its k smallest hashes.
Candidate pairs come from an inverted index on the sketch values. A pair is pruned if its estimated
Jaccard similarity is far below the threshold, and is otherwise verified on its full shingle sets.

Posting lists are never expanded into all pairs. Identical sets are deduplicated into one node, and
each list member is first compared only with the list's most central node, which connects duplicate
clusters of any size. Sets whose sketches still overlap across components are then searched
exhaustively with prefix filtering. The result matches an all-pairs comparison unless the estimate
prunes a true match, which has a probability of at most ``FALSE_NEGATIVE_RATE`` per pair.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.llm import text_arrays
from coinstrata.llm.corpus import (
    Materialiser,
    apply_text_udf,
    row_key,
    stored,
    working_tables,
)
from coinstrata.llm.text_arrays import (
    Words,
    lengths_to_offsets,
    positions_within_runs,
    run_starts,
    splitmix64,
)
from coinstrata.operators.components import connected_components
from coinstrata.operators.joins import broadcast_if_small, lookup_join

# Probability that the estimate prunes a pair at the threshold; lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-9

ADDED_COLUMNS = ("n_shingles", "component_id", "kept")

# Posting lists are self-joined in tiles of about this many rows per side.
_TILE_SIZE = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingle sets have Jaccard similarity >= ``percent``."""

    words: int = 5
    percent: int = 75
    sketch_size: int = 64

    @property
    def least_estimate(self) -> float:
        """Lower bound on a matching pair's estimated similarity, up to ``FALSE_NEGATIVE_RATE``."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k))
        return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)) / k

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= size_sum.cast("long") * self.percent
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text in ascending order."""
        data, offsets = text_arrays.flatten_bytes(texts)
        data = text_arrays.lowercase_ascii(data, text_arrays.is_upper(data))
        words = Words.find(data, offsets, ~text_arrays.is_whitespace(data))
        word_counts = words.counts()
        word_hashes = words.hashes()
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        starts = np.repeat(words.bounds[:-1], shingle_counts) + positions_within_runs(
            shingle_counts
        )
        available_words = np.repeat(word_counts, shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self.words):
            word_hash = word_hashes.take(starts + i, mode="clip") * (
                i < available_words
            )
            hashes = splitmix64(hashes + word_hash)

        hashes = hashes.view(np.int64)
        sorted_hashes = [
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(shingle_counts))
        ]
        return pa.array(
            [row[run_starts(row)] for row in sorted_hashes], pa.list_(pa.int64())
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's ``size``, 128-bit ``fingerprint`` and bottom-k ``sketch``."""
        sets = self.shingle_sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.values.to_numpy()) for shingles in sets
        ]
        columns = [
            sets.value_lengths().cast(pa.int64()),
            pa.array(fingerprints, pa.binary()),
            pc.list_slice(sets, 0, self.sketch_size),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "sketch"])


def _join_endpoints(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join each endpoint's ``column`` as ``of_a`` and ``of_b``, ``b`` last as it may be skewed."""
    for endpoint in "ab":
        endpoint_values = nodes.select("node", column).toDF(endpoint, f"of_{endpoint}")
        pairs = lookup_join(pairs, endpoint_values, [endpoint], "inner")
    return pairs


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it is isolated."""
    component = F.coalesce("component", "node")
    return df.join(labels, "node", "left").withColumn("component", component)


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components in the similarity graph, whose nodes are distinct shingle sets."""

    rule: SimilarityConfig
    store: Materialiser

    def overlapping(self, postings: DataFrame) -> DataFrame:
        """Return the nodes with enough sketch values in ``postings`` to be match candidates.

        A node's ``centrality`` is the mean length of its posting lists.
        """
        overlaps = postings.groupBy("node", "retained").agg(
            F.count("*").alias("shared"), F.sum("members").alias("members")
        )
        is_candidate = F.col("shared") >= F.floor(
            self.rule.least_estimate * F.col("retained")
        )
        centrality = F.col("members") / F.col("retained")
        return overlaps.filter(is_candidate).select(
            "node", centrality.alias("centrality")
        )

    def inverted_lists(self, nodes: DataFrame) -> DataFrame:
        """Build a posting per node and shared sketch ``value``; ``members`` is the list length."""
        postings = nodes.select(
            "node",
            F.size("sketch").alias("retained"),
            F.explode("sketch").alias("value"),
        )
        list_sizes = (
            postings.groupBy("value")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        return self.store(lookup_join(postings, list_sizes, ["value"], "inner"))

    def with_full_sets(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        """Recompute each candidate node's ``shingles`` from one of its documents."""
        candidate_keys = broadcast_if_small(
            candidates.select("key", "node"), candidates.count()
        )
        texts = docs.select(row_key().alias("key"), "text").join(candidate_keys, "key")
        shingle_sets = self.rule.shingle_sets
        shingles = apply_text_udf(lambda: shingle_sets, "array<long>").alias("shingles")
        return self.store(texts.dropDuplicates(["node"]).select("node", shingles))

    def confirmed(
        self, pairs: DataFrame, candidates: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Filter pairs by the union-sketch estimate, then by exact Jaccard similarity."""
        intersection = F.array_intersect("of_a", "of_b")
        union_sketch = F.slice(
            F.sort_array(F.array_union("of_a", "of_b")), 1, self.rule.sketch_size
        )
        estimate = F.size(F.array_intersect(union_sketch, intersection)) / F.size(
            union_sketch
        )
        likely_pairs = _join_endpoints(pairs, candidates, "sketch").filter(
            estimate >= self.rule.least_estimate
        )
        pair_shingles = _join_endpoints(likely_pairs.select("a", "b"), sets, "shingles")
        is_match = self.rule.reached(
            F.size(intersection), F.size("of_a") + F.size("of_b")
        )
        return self.store(pair_shingles.filter(is_match).select("a", "b"))

    def central_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each node in a posting list with the list's most central node."""
        central_node = F.max(F.struct("centrality", "node"))["node"]
        centres = postings.groupBy("value").agg(central_node.alias("b"))
        pairs = lookup_join(postings, centres, ["value"], "inner")
        return pairs.select(F.col("node").alias("a"), "b").filter("a != b").distinct()

    def prefixes(self, sets: DataFrame) -> DataFrame:
        """Return the prefix-filtered postings that could produce a cross-component match.

        Only shingles found in multiple components count, ordered rarest first. At the first shingle
        two sets share, each one's remaining count (``ahead``) is an upper bound on their overlap.
        """
        postings = sets.select(
            "node",
            "component",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("value"),
        )
        component_counts = postings.groupBy("value", "component").agg(
            F.count("*").alias("share"), F.min("size").alias("size")
        )
        list_stats = component_counts.groupBy("value").agg(
            F.sum("share").alias("members"),
            F.max(F.struct("share", "component")).alias("main"),
            F.min("size").alias("least_size"),
        )
        cross_postings = lookup_join(
            postings, list_stats.filter("main.share < members"), ["value"], "inner"
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("members"), "value"
        )
        remaining = F.col("ahead").cast("long")
        size = F.col("size").cast("long")
        return self.store(
            cross_postings.withColumn("ahead", F.row_number().over(frequency_window))
            .filter(100 * remaining >= self.rule.percent * size)
            .filter(self.rule.reached(remaining, size + F.col("least_size")))
        )

    def remaining_pairs(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a prefix shingle and pass the positional filter.

        Nodes in a posting list's largest component are never paired with each other.
        """
        member = F.struct("node", "component", "size", "ahead")
        tile_rows = F.ceil((F.col("members") - F.col("main.share")) / _TILE_SIZE)
        tile_columns = F.ceil(F.col("members") / _TILE_SIZE)

        def hash_to_bucket(num_buckets: Column) -> Column:
            return F.pmod(F.xxhash64("node"), num_buckets)

        def explode_buckets(num_buckets: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), num_buckets - 1))

        minority_postings = prefixes.filter("component != main.component")
        left = minority_postings.select(
            "value", hash_to_bucket(tile_rows), explode_buckets(tile_columns), member
        )
        right = prefixes.select(
            "value", explode_buckets(tile_rows), hash_to_bucket(tile_columns), member
        )
        join_keys = ["value", "row", "column"]
        can_match = self.rule.reached(
            F.least("a.ahead", "b.ahead"), F.expr("a.size + b.size")
        )
        return (
            left.toDF(*join_keys, "a")
            .join(right.toDF(*join_keys, "b"), join_keys)
            .filter((F.col("a.component") != F.col("b.component")) & can_match)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .distinct()
        )

    def components(self, nodes: DataFrame, docs: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one edge."""
        postings = self.inverted_lists(nodes)
        candidates = self.store(nodes.join(self.overlapping(postings), "node"))
        postings = self.store(
            postings.join(candidates.select("node", "centrality"), "node")
        )
        sets = self.with_full_sets(candidates, docs)
        labels = connected_components(
            self.confirmed(self.central_pairs(postings), candidates, sets)
        )

        postings = _with_component(postings, labels)
        list_flags = postings.groupBy("value").agg(
            F.expr("min(component) < max(component) AS mixed")
        )
        cross_postings = lookup_join(
            postings, list_flags.filter("mixed"), ["value"], "left_semi"
        )
        unresolved = _with_component(
            sets.join(self.overlapping(cross_postings), "node", "left_semi"), labels
        )
        new_edges = self.confirmed(
            self.remaining_pairs(self.prefixes(unresolved)), candidates, sets
        )
        return (
            connected_components(labels.union(new_edges))
            if new_edges.count()
            else labels
        )


def _mark_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``key`` and ``ADDED_COLUMNS`` for each row of ``docs``."""
    sketch = apply_text_udf(
        lambda: config.sketches, "size long, fingerprint binary, sketch array<long>"
    )
    with working_tables(docs.sparkSession) as store:
        keyed_docs = docs.select(row_key().alias("key"), sketch.alias("set"))
        sketches = store(keyed_docs.select("key", "set.*"))
        by_fingerprint = sketches.filter("size > 0").groupBy("fingerprint")
        nodes = store(
            by_fingerprint.agg(
                F.min("key.doc_id").alias("least_id"),
                F.min("key").alias("key"),
                F.first("sketch").alias("sketch"),
            )
            .sortWithinPartitions("fingerprint")
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = store(
            _with_component(
                nodes.drop("key", "sketch"),
                _ComponentFinder(config, store).components(nodes, docs),
            )
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        labelled_nodes = lookup_join(nodes, component_ids, ["component"], "inner")
        component_id = F.coalesce("component_id", "key.doc_id")
        return stored(
            lookup_join(sketches, labelled_nodes, ["fingerprint"], "left").select(
                "key",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
            )
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text shorter than
    the shingle size forms a single shingle. Null texts and texts without words match nothing.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Duplicate rows are kept or dropped together, and a row with a null id is kept only if all ids in
    its component are null. Other columns are ignored. Empty input gives an empty result.
    """
    return _mark_near_duplicates(docs, config).select("key.doc_id", *ADDED_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns."""
    dropped_keys = (
        _mark_near_duplicates(docs, config).filter(~F.col("kept")).select("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(dropped_keys, dropped_keys.count()), "key", "anti"
    ).select("row.*")

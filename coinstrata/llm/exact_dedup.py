"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame functions.

The first pass hashes each text to a few bit positions and sets the bits that were hit more than
once. The second pass probes that filter. A text with any unset bit is guaranteed unique and skips
the shuffle. Only the remaining candidates are shuffled and compared by SHA-256.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.llm.corpus import text_or_empty
from coinstrata.session import checkpoint

# These settings give a false positive rate of about 1 in 200.
HASHES_PER_TEXT = 3
BITS_PER_TEXT = 16
MAX_FILTER_BYTES = 128 << 20

ADDED_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

# The size of a Spark bitmap. All bits for a given text fall in a single block.
_BLOCK_BITS = 32_768


def _bit_positions(text_hash: Column) -> list[Column]:
    return [
        F.pmod(F.xxhash64(text_hash, F.lit(seed)), F.lit(_BLOCK_BITS)).cast("int")
        for seed in range(HASHES_PER_TEXT)
    ]


def _is_bit_set(bitmap: Column, pos: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(pos, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return F.bit_get(byte, pos % 8) == 1


def _build_duplicate_filter(hashed: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return a ``bitmap`` per ``block`` of the bits hit more than once, and the number of blocks.

    Hits are counted in a filter sized for all rows. If that exceeds ``max_bytes``, blocks are ORed
    together, which raises the false positive rate but never causes false negatives.
    """
    ideal_blocks = 1 << (hashed.count() * BITS_PER_TEXT // _BLOCK_BITS).bit_length()
    n_blocks = min(
        ideal_blocks, 1 << max((8 * max_bytes // _BLOCK_BITS).bit_length() - 1, 0)
    )
    hits = hashed.select(
        F.pmod("hash", F.lit(ideal_blocks)).alias("block"),
        F.explode(F.array(*_bit_positions(F.col("hash")))).alias("cell"),
    )
    collisions = hits.groupBy("block", "cell").count().filter(F.col("count") > 1)
    by_block = collisions.groupBy((F.col("block") % n_blocks).alias("block"))
    return by_block.agg(F.bitmap_construct_agg("cell").alias("bitmap")), n_blocks


def split_duplicate_candidates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows with guaranteed unique text and duplicate candidates."""
    hashed = docs.select(
        F.struct("*").alias("row"), F.xxhash64(text_or_empty()).alias("hash")
    )
    bitmaps, n_blocks = _build_duplicate_filter(hashed, max_filter_bytes)
    probed = hashed.withColumn("block", F.pmod("hash", F.lit(n_blocks))).join(
        F.broadcast(checkpoint(bitmaps)), "block", "left"
    )
    all_set = reduce(
        and_,
        [_is_bit_set(F.col("bitmap"), pos) for pos in _bit_positions(F.col("hash"))],
    )
    is_candidate = F.coalesce(all_set, F.lit(False))
    return probed.filter(~is_candidate).select("row.*"), probed.filter(
        is_candidate
    ).select("row.*")


def _resolve_duplicate_groups(candidates: DataFrame, digest: Column) -> DataFrame:
    """Group ``candidates`` by digest and mark the row to keep in each group.

    The aggregation and join keys include the source partition id to avoid skew: a large group is
    processed in pieces no bigger than one input partition.
    """
    numbered = checkpoint(
        candidates.select(
            F.struct("*").alias("row"),
            digest.alias("text_sha256"),
            F.spark_partition_id().alias("split"),
            F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias(
                "claim"
            ),
        )
    )
    keys = ["text_sha256", "split"]
    window = Window.partitionBy("text_sha256")
    partials = numbered.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.max("claim").alias("best")
    )
    totals = partials.select(
        *keys,
        F.sum("rows").over(window).alias("size"),
        F.max("best").over(window).alias("winner"),
    )
    return numbered.join(totals, keys).select(
        "row.*",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("claim.number") == F.col("winner.number")).alias("kept"),
        "text_sha256",
    )


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row of ``docs``.

    Identical texts of any length are duplicates, and null is treated as empty. Each group keeps the
    row with the largest ``doc_id``, with null ids ranked lowest. On ties, such as fully duplicated
    rows, exactly one row is kept. Input columns with the added names are replaced, and all others
    pass through. Empty input gives an empty result.

    ``max_filter_bytes`` caps the broadcast filter size. It affects performance, not the result.
    """
    unique, candidates = split_duplicate_candidates(
        docs.drop(*ADDED_COLUMNS), max_filter_bytes
    )
    digest = F.sha2(text_or_empty(), 256)
    defaults = [F.col("doc_id"), F.lit(1).cast("long"), F.lit(True), digest]
    return unique.withColumns(dict(zip(ADDED_COLUMNS, defaults))).union(
        _resolve_duplicate_groups(candidates, digest)
    )

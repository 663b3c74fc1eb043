"""Suffix and LCP array construction by distributed prefix doubling, using only the DataFrame API.

The input has one ``symbol`` per position (``place``). Consecutive positions form a sequence, and a
suffix runs to the end of its sequence. Level ``k`` ranks suffixes by their first ``2**k`` symbols,
using the ranks of the two halves. A suffix is resolved, and discarded from later levels, once it is
unique or fully read (Dementiev et al., 2008), so the levels shrink until no ties remain.

Each suffix stores its rank at every level in ``ranks``. These arrays sort in the same order as the
suffixes, so resolved suffixes never need to be re-ranked.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.corpus import Materialiser
from coinstrata.operators.joins import lookup_join
from coinstrata.operators.ordering import with_previous_value


def assign_ordered_ids(
    df: DataFrame, sort_cols: list[str], id_col: str, store: Materialiser
) -> DataFrame:
    """Add ``id_col``, increasing in ``sort_cols`` order, and materialise to keep the ids stable."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return store(sorted_df.withColumn(id_col, F.monotonically_increasing_id()))


def _with_tails(level: DataFrame, width: int) -> DataFrame:
    """Add each tied suffix's ``tail``, the suffix starting ``width`` positions later, if any.

    A tail resolved at an earlier level is propagated through the ``settled_tail`` of the suffix at
    the midpoint, which avoids scanning all resolved suffixes.
    """
    suffix = F.struct("ranks", "reach", "tied")
    is_head_col = F.col("own")

    def build_message(payload: Column, offset: int, is_head: bool = False) -> Column:
        target = (F.col("place") - offset).alias("place")
        return F.struct(target, payload.alias("suffix"), F.lit(is_head).alias("own"))

    messages = (
        build_message(suffix, 0, True),
        build_message(suffix, width),
        build_message(F.col("settled_tail"), width // 2),
    )
    return (
        level.select(F.inline(F.array(*messages)))
        .dropna(subset="suffix")
        .groupBy("place")
        .agg(
            F.first(F.when(is_head_col, F.col("suffix")), ignorenulls=True).alias(
                "head"
            ),
            F.first(F.when(~is_head_col, F.col("suffix")), ignorenulls=True).alias(
                "tail"
            ),
        )
        .dropna(subset="head")
        .select(
            "place", "head.*", F.when(F.col("head.tied"), F.col("tail")).alias("tail")
        )
    )


def _double_prefix_ranks(
    level: DataFrame, width: int, store: Materialiser
) -> DataFrame:
    """Rank a level's tied suffixes by their first ``2 * width`` symbols and add ``settled_tail``."""
    halves = level.filter("tied").withColumns(
        {
            "first": F.element_at("ranks", -1),
            "second": F.coalesce("tail.ranks", F.array()),
            "reach": width + F.zeroifnull("tail.reach"),
        }
    )
    key_cols = ["first", "second"]
    pair_ranks = assign_ordered_ids(
        halves.groupBy(*key_cols).count(), key_cols, "rank", store
    )
    return lookup_join(halves, pair_ranks, key_cols, "inner").select(
        "place",
        F.array_append("ranks", F.col("rank")).alias("ranks"),
        "reach",
        ((F.col("count") > 1) & (F.col("reach") == 2 * width)).alias("tied"),
        F.when(~F.col("tail.tied"), F.col("tail")).alias("settled_tail"),
    )


def _refine_lcp(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` of ``place`` and ``neighbour``, given its most significant bit.

    Pairs with the same shift that start within that lower bound of each other lie in one matching
    run and share the search for its end. For adjacent entries in a suffix array of n symbols, this
    takes O(n log n) comparisons in the worst case (Karkkainen, Manzini and Puglisi, 2009).
    """
    run_keys = ["shift", "lcp", "part"]
    inexact_pairs = pairs.filter("lcp > 1").selectExpr(
        "*", "neighbour - place AS shift", "place div lcp AS part"
    )
    candidate_ends = F.expr("sequence(max(place) + lcp, min(place) + 2 * lcp - 1)")
    run_ends = (
        inexact_pairs.groupBy(*run_keys)
        .agg(candidate_ends.alias("ends"))
        .select(*run_keys, F.explode("ends").alias("end"))
        .join(symbols.toDF("end", "own"), "end", "left")
        .withColumn("other_end", F.col("end") + F.col("shift"))
        .join(symbols.toDF("other_end", "other"), "other_end", "left")
        .filter("(own = other) IS NOT TRUE")
        .groupBy(*run_keys)
        .agg(F.min("end").alias("end"))
    )
    refined_pairs = inexact_pairs.join(run_ends, run_keys).withColumn(
        "lcp", F.expr("int(end - place)")
    )
    return refined_pairs.select(*pairs.columns).union(pairs.filter("lcp <= 1"))


@dataclass(frozen=True)
class SuffixArray:
    """Completed prefix-doubling levels, with ``place``, ``ranks``, ``reach``, ``tied`` and ``tail``.

    ``reach`` is the number of symbols read, which is the full length for identical suffixes.
    ``settled`` holds all resolved suffixes in one table, so query plans do not grow with the levels.
    """

    levels: list[DataFrame]
    settled: DataFrame
    store: Materialiser

    @classmethod
    def of(cls, symbols: DataFrame, store: Materialiser) -> "SuffixArray":
        """Sort all suffixes, in a number of steps logarithmic in the longest repeat's length."""
        initial_level = symbols.selectExpr(
            "place",
            "array(symbol) AS ranks",
            "1 AS reach",
            "true AS tied",
            "null AS settled_tail",
        )
        levels = [store(_with_tails(initial_level, 1))]
        while not levels[-1].filter("tied").isEmpty():
            width = 2 ** (len(levels) - 1)
            levels.append(
                store(
                    _with_tails(
                        _double_prefix_ranks(levels[-1], width, store), 2 * width
                    )
                )
            )
        resolved = (
            reduce(DataFrame.union, levels).filter("NOT tied").drop("tied", "tail")
        )
        return cls(levels, store(resolved), store)

    def suffixes(self) -> DataFrame:
        """Return every suffix's ``place``, its sort key ``ranks`` and its ``reach``."""
        return self.settled

    def lcp_array(self) -> DataFrame:
        """Return ``ranks``, ``reach``, ``copies`` and the earliest ``place`` per distinct suffix.

        ``lcp`` is the length of the longest common prefix with the previous distinct suffix. Its
        most significant bit comes from the ranks, and the remaining bits from comparing symbols.
        """
        distinct_suffixes = self.settled.groupBy(
            F.lit(0).alias("corpus"), "ranks", "reach"
        ).agg(
            F.count("*").alias("copies"),
            F.min("place").alias("place"),
            F.max("place").alias("latest"),
        )
        suffix = F.struct("latest", "ranks")
        adjacent = with_previous_value(
            distinct_suffixes, "corpus", ["ranks"], suffix, "before"
        )
        shared_levels = (
            "size(filter(zip_with(ranks, before.ranks, (a, b) -> a = b), same -> same))"
        )
        pairs = self.store(
            adjacent.select(
                *distinct_suffixes.drop("corpus", "latest").columns,
                F.col("before.latest").alias("neighbour"),
                F.expr(
                    f"if({shared_levels} > 0, shiftleft(1, {shared_levels} - 1), 0)"
                ).alias("lcp"),
            )
        )
        symbols = self.levels[0].select("place", F.col("ranks")[0])
        return _refine_lcp(pairs, symbols).drop("neighbour")

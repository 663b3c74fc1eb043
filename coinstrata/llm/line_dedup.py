"""Suffix array deduplication of repeated runs of lines, using only DataFrame functions.

Each line that occurs more than once gets an id, turning the corpus into id sequences delimited by
unique lines and document boundaries. ``prefix_doubling`` sorts all their suffixes. Adjacent
suffixes that share a prefix form nested longest-common-prefix (LCP) intervals. An interval holds
all occurrences of one run, and its minimum LCP is their match length. All but the first occurrence
are removed, unless the run is only formatting. Overlapping or adjacent duplicates are merged and
removed as one maximal run.
"""

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.columns import evaluate_once
from coinstrata.llm.corpus import (
    Materialiser,
    row_key,
    stored,
    text_or_empty,
    working_tables,
)
from coinstrata.llm.prefix_doubling import SuffixArray, assign_ordered_ids
from coinstrata.operators.joins import broadcast_if_small, lookup_join
from coinstrata.operators.ordering import with_previous_value

# Runs of only whitespace and punctuation are kept as formatting if below both thresholds.
MIN_LINES = 4
MIN_CHARS = 40

ADDED_COLUMNS = ("removed_runs", "kept_text")

_CONTENT_CHAR_PATTERN = r"[^\p{IsWhite_Space}\p{P}\p{Punct}]"


def _min_run_length(
    sizes: Column, line_idx: Column, min_lines: int, min_chars: int
) -> Column:
    """Return how many lines a run at ``line_idx`` needs to be removable, given line ``sizes``."""

    def is_too_short(n_lines: Column) -> Column:
        return (
            F.aggregate(F.slice(sizes, line_idx + 1, n_lines), F.lit(0), add)
            < min_chars
        )

    min_length = F.size(F.filter(F.lit(list(range(min_lines))), is_too_short))
    return F.when(F.get(sizes, line_idx) >= min_chars, 1).otherwise(min_length)


def _explode_hashed_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each line's ``digest`` and ``place``, an increasing id consecutive per document."""
    lines = F.split(text_or_empty(), "\n")
    digests = F.transform(lines, lambda line: F.unhex(F.md5(line)))
    digests_with_sentinel = F.array_append(digests, F.lit(None).cast("binary"))

    def get_effective_size(line: Column) -> Column:
        """Count a line with content as ``min_chars``, so it is removable at any length."""
        return F.when(line.rlike(_CONTENT_CHAR_PATTERN), min_chars).otherwise(
            F.length(line)
        )

    def to_line_struct(digest: Column, line_idx: Column) -> Column:
        min_length = _min_run_length(F.col("sizes"), line_idx, min_lines, min_chars)
        return F.struct(
            line_idx.alias("line"), digest.alias("digest"), min_length.alias("needed")
        )

    return (
        docs.select(
            row_key(), digests_with_sentinel, F.transform(lines, get_effective_size)
        )
        .toDF("key", "digests", "sizes")
        .dropDuplicates(["key"])
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key", F.inline(F.transform("digests", to_line_struct)))
        .withColumn("place", F.monotonically_increasing_id())
    )


def _assign_line_ids(lines: DataFrame, materialise: Materialiser) -> DataFrame:
    """Return the ``place`` and id (``symbol``) of each line that occurs more than once."""
    repeated = (
        lines.dropna(subset="digest").groupBy("digest").count().filter("count > 1")
    )
    ids = assign_ordered_ids(
        repeated.select("digest"), ["digest"], "symbol", materialise
    )
    return lookup_join(lines, ids, ["digest"], "inner").select("place", "symbol")


def _find_repeated_suffixes(distinct_suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``place`` and run ``length`` of all but the earliest suffix in each LCP interval.

    Intervals deeper than ``min_lines`` are redundant: their runs are covered by a chain of runs
    found at that depth.
    """
    depths = F.explode(F.sequence("needed", F.least("reach", F.lit(min_lines))))
    by_depth = distinct_suffixes.select("ranks", "place", "lcp", depths.alias("depth"))
    is_start = F.col("lcp") < F.col("depth")
    start_pos = F.when(is_start, F.col("place"))
    with_starts = with_previous_value(by_depth, "depth", ["ranks"], start_pos, "opened")
    members = with_starts.withColumn(
        "interval", F.struct("depth", F.coalesce(start_pos, "opened"))
    )
    intervals = members.groupBy("interval").agg(
        F.min(F.when(~is_start, F.col("lcp"))).alias("length"),
        F.min("place").alias("earliest"),
    )
    occurrences = lookup_join(
        members, intervals.dropna(subset="length"), ["interval"], "inner"
    )
    return occurrences.filter("place > earliest").select("place", "length")


def _find_duplicate_runs(
    lines: DataFrame, min_lines: int, materialise: Materialiser
) -> DataFrame:
    """Return the first line and ``length`` of each duplicate run that is not just formatting."""
    suffix_array = SuffixArray.of(_assign_line_ids(lines, materialise), materialise)
    distinct = suffix_array.lcp_array().join(lines.select("place", "needed"), "place")
    distinct = materialise(distinct.filter("reach >= needed"))
    originals = distinct.filter("copies > 1").select(
        "ranks", F.col("place").alias("earliest")
    )
    exact_matches = lookup_join(
        suffix_array.suffixes(), originals, ["ranks"], "inner"
    ).filter("place > earliest")
    prefix_matches = _find_repeated_suffixes(distinct, min_lines)
    return prefix_matches.union(exact_matches.select("place", "reach")).join(
        lines, "place"
    )


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``line``, ``length``) runs into ``removed_runs`` per key."""
    doc_window = Window.partitionBy("key").orderBy("line")
    end = F.col("line") + F.col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run = F.struct(
        F.min("line").alias("start"), (F.max(end) - F.min("line")).alias("length")
    )
    return (
        duplicate_runs.withColumn("after_gap", F.col("line") > prev_max_end)
        .withColumn("gaps", F.count_if("after_gap").over(doc_window))
        .groupBy("key", "gaps")
        .agg(run.alias("run"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("run")).alias("removed_runs"))
    )


def _remove_runs(df: DataFrame) -> DataFrame:
    """Remove ``removed_runs`` from the text of each ``row``. Null means nothing to remove."""
    runs = F.col("removed_runs")
    text = F.coalesce("row.text", F.lit(""))

    def drop_runs(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run["start"] + run["length"]), 0
        )
        ends = F.array_append(runs["start"], F.size(lines))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(parts), "\n")

    kept_text = F.when(runs.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), drop_runs)
    )
    return df.select(
        "row.*",
        F.coalesce(runs, F.array()).alias("removed_runs"),
        kept_text.alias("kept_text"),
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove every run of lines that has an earlier occurrence, even a single one-letter line.

    Only formatting is exempt: runs of whitespace and punctuation below both ``min_lines`` and
    ``min_chars``. A blank line or a lone bracket is therefore only removed within a longer run.
    Lines are split on newlines and compared exactly. Occurrences are ordered by ``doc_id``, then by
    line. Runs may overlap their earlier occurrence, but never span documents. Adds ``kept_text``
    and the maximal ``removed_runs``, each with a zero-based ``start`` line and a ``length``.

    A null text is treated as empty (one blank line), and texts are never truncated. Null ids sort
    first, and texts with the same id are ordered by hash. Duplicate rows count as one document and
    get the same result. Input columns with the added names are replaced, and all others pass
    through. Empty input gives an empty result.
    """
    with working_tables(docs.sparkSession) as materialise:
        lines = materialise(_explode_hashed_lines(docs, min_lines, min_chars))
        runs = stored(_merge_runs(_find_duplicate_runs(lines, min_lines, materialise)))
    runs = broadcast_if_small(runs, runs.select(F.explode("removed_runs")).count())
    keyed = docs.drop(*ADDED_COLUMNS).select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return _remove_runs(keyed.join(runs, "key", "left"))

"""Tests that prefix doubling produces the same suffix and LCP arrays as a naive suffix sort."""

import random
from os.path import commonprefix

from coinstrata.llm.corpus import stored
from coinstrata.llm.prefix_doubling import SuffixArray
from tests.llm.samples import get_physical_plan


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(0)
    shared = rng.choices(range(3), k=45)
    sequences = [
        shared,
        shared,
        [*shared[:39], 7],
        [5, *shared[2:], 1],
        [4] * 21,
        [0, 1] * 9,
        [9],
    ]
    suffix_by_position = {
        100 * index + start: sequence[start:]
        for index, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    rows = [(position, suffix[0]) for position, suffix in suffix_by_position.items()]
    suffix_array = SuffixArray.of(
        spark.createDataFrame(rows, "place long, symbol long"), stored
    )

    order = [
        row.place for row in suffix_array.suffixes().orderBy("ranks", "place").collect()
    ]
    assert order == sorted(suffix_by_position, key=suffix_by_position.get)

    lcp_rows = sorted(suffix_array.lcp_array().collect(), key=lambda row: row.ranks)
    suffixes = [tuple(suffix_by_position[row.place]) for row in lcp_rows]
    assert suffixes == sorted(set(map(tuple, suffix_by_position.values())))
    assert [row.lcp for row in lcp_rows] == [
        len(commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]
    assert all(
        row.reach == len(suffix_by_position[row.place])
        for row in lcp_rows
        if row.copies > 1
    )

    level_sizes = [level.count() for level in suffix_array.levels]
    assert len(level_sizes) == 7 and level_sizes[-1] < level_sizes[0] / 4


def test_lcp_of_long_repeats_is_exact_with_bounded_plan_size(spark):
    rng = random.Random(1)
    shared = rng.choices(range(2), k=150)
    fibonacci = [[1], [0]]
    while len(fibonacci[-1]) < 100:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    edited = [
        [*shared[:index], 2, *shared[index + 1 :]]
        for index in (0, 31, 32, 64, 127, 149)
    ]
    sequences = [
        shared,
        *edited,
        *fibonacci,
        shared[:129],
        shared,
        [3] * 70,
        [3] * 70,
        edited[2],
    ]
    # Only one unused position separates sequences, so a comparison can overrun into the next one.
    suffix_by_position = [
        tuple(seq[start:]) for seq in sequences for start in range(len(seq) + 1)
    ]
    rows = [
        (position, suffix[0])
        for position, suffix in enumerate(suffix_by_position)
        if suffix
    ]
    suffix_array = SuffixArray.of(
        spark.createDataFrame(rows, "place long, symbol long"), stored
    )
    lcp_df = suffix_array.lcp_array()

    plan = get_physical_plan(lcp_df)
    assert len(suffix_array.levels) == 9
    assert plan.count("Join") <= 3 and plan.count("Scan") <= 5

    suffixes = sorted(set(suffix_by_position))
    assert [
        (suffix_by_position[row.place], row.lcp)
        for row in lcp_df.orderBy("ranks").collect()
    ] == [(pair[1], len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])]

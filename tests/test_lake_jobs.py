"""Tests for run file loading, Gold releases, Silver clustering and Bronze archiving."""

import pyarrow as pa
import pytest

from coinstrata.bronze.archive import (
    read_bronze_with_archives,
    archive_old_partitions,
    get_archive_status,
)
from coinstrata.bronze.file_loads import RunFileReport, load_run_files
from coinstrata.bronze.storage import store_snapshots
from coinstrata.catalog import QUERIES
from coinstrata.gold.releases import open_release, publish_release
from coinstrata.plans.drill import interrupt_release
from coinstrata.silver.clustering import cluster_by_coin, with_file_numbers
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import read_landed_files
from tests import brute_force
from tests.comparing import assert_same_rows, get_parquet_mtimes, rows_of
from tests.failures import Stopped, stopped_amid_commit
from tests.rows import (
    make_bronze_df,
    day,
    make_history_df,
    make_landing_file,
    to_parquet_bytes,
    raw,
    make_silver_row,
    make_input_df,
)


def run_file_name(second: int, date: str = "20250301") -> str:
    return f"coins_markets_{date}T1000{second:02}Z.parquet"


def load(lake: Lake, *files: dict) -> RunFileReport:
    return load_run_files(make_input_df(lake.spark, "landing_files", files), lake)


def test_load_logs_status_of_every_landed_file(lake):
    three_row_bytes = to_parquet_bytes([raw("a"), raw("a"), raw(None)])
    two_row_bytes = to_parquet_bytes([raw("b"), raw("c")])
    reordered_bytes = to_parquet_bytes(
        [raw("d", 9)], lambda table: table.select(table.column_names[::-1])
    )
    # The invalid files are synthetic.
    wrong_type_bytes = to_parquet_bytes(
        [raw()], lambda table: table.set_column(4, "market_cap", [[1.0]])
    )
    cases = [
        (
            make_landing_file(1, f"late/{run_file_name(0)}", two_row_bytes, 5),
            "conflict",
            "name_taken",
            2,
        ),
        (
            make_landing_file(2, f"cut/{run_file_name(0)}", three_row_bytes[:-9]),
            "refused",
            "unreadable",
            None,
        ),
        (
            make_landing_file(3, f"dt=1999-01-01/{run_file_name(0)}", three_row_bytes),
            "loaded",
            None,
            3,
        ),
        (make_landing_file(4, run_file_name(1), three_row_bytes), "copy", None, 3),
        (make_landing_file(5, run_file_name(2), two_row_bytes, 6), "copy", None, 2),
        (
            make_landing_file(6, run_file_name(0, "20250230"), reordered_bytes),
            "loaded",
            None,
            1,
        ),
        (
            make_landing_file(7, "latest.parquet", reordered_bytes, -1),
            "refused",
            "bad_name",
            None,
        ),
        (make_landing_file(8, run_file_name(3), None), "refused", "unreadable", None),
        (
            make_landing_file(9, run_file_name(4), to_parquet_bytes([])),
            "refused",
            "no_rows",
            None,
        ),
        (
            make_landing_file(10, run_file_name(5), wrong_type_bytes),
            "refused",
            "wrong_columns",
            None,
        ),
    ]
    reports = [load(lake, *[case[0] for case in cases]) for _ in range(2)]

    assert reports == [
        RunFileReport(lake.bronze.path, *counts)
        for counts in ([2, 2, 1, 5, 4], [0] * 5)
    ]
    expected = [(None, day(1)), ("a", day(1)), ("a", day(1)), ("d", None)]
    assert rows_of(lake.bronze.read(), "coin_id", "dt") == expected
    log_rows = rows_of(
        lake.run_file_log.read(), "file_id", "status", "reason", "row_count"
    )
    assert log_rows == [(file["file_id"], *outcome) for file, *outcome in cases]
    expected_quarantined = [
        (file["file_id"], file["content"]) for file, _, reason, _ in cases if reason
    ]
    assert (
        rows_of(lake.run_file_quarantine.read(), "file_id", "content")
        == expected_quarantined
    )


def test_interrupted_load_recovers_before_duplicate_and_conflict_checks(lake):
    first_bytes = to_parquet_bytes([raw("a"), raw("a"), raw("b")])
    other_bytes = to_parquet_bytes([raw("c")])
    with stopped_amid_commit("coins_markets", "coin_id = 'b'"), pytest.raises(Stopped):
        load(lake, make_landing_file(1, run_file_name(0), first_bytes))
    assert lake.bronze.read().isEmpty()

    load(
        lake,
        make_landing_file(2, run_file_name(1), first_bytes, -5),
        make_landing_file(3, f"other/{run_file_name(0)}", other_bytes, -5),
    )
    assert rows_of(lake.bronze.read(), "coin_id") == [("a",), ("a",), ("b",)]
    statuses = [(1, "loaded"), (2, "copy"), (3, "conflict")]
    assert rows_of(lake.run_file_log.read(), "file_id", "status") == statuses


def test_loads_multiple_files_of_same_run_from_disk(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for second, coins in enumerate(["abc", "de"]):
        (landing_dir / run_file_name(second)).write_bytes(
            to_parquet_bytes(map(raw, coins))
        )
    (landing_dir / run_file_name(2)).touch()
    report = load_run_files(read_landed_files(spark, str(landing_dir)), lake)
    assert report == RunFileReport(lake.bronze.path, 2, 0, 0, 1, 5)


def test_sample_file_load_matches_brute_force(spark, sample_dir):
    expected = pa.concat_tables(
        brute_force.load_valid_run_files(f"{sample_dir}/landing_files.parquet")
    )
    assert_same_rows(QUERIES["load_run_files"](spark, sample_dir).drop("dt"), expected)


def test_release_is_published_atomically(spark, lake):
    def get_row_counts(release):
        return release.overview.read().count(), release.performance.read().count()

    lake.silver.append(
        make_history_df(spark, make_silver_row("a"), make_silver_row("b"))
    )
    interrupt_release(lake)
    assert any(
        "coin_performance" in path for path in get_parquet_mtimes(lake.path("releases"))
    )
    with pytest.raises(ValueError, match="no published release"):
        open_release(lake)

    publish_release(lake)
    previous_release = open_release(lake)
    lake.silver.append(make_history_df(spark, make_silver_row("a", 2)))
    publish_release(lake)
    assert (get_row_counts(previous_release), get_row_counts(open_release(lake))) == (
        (1, 2),
        (2, 3),
    )


def test_clustered_files_contain_contiguous_coin_id_ranges(spark, lake):
    for coins in ("é", "bZ", "ac"):
        rows = [
            make_silver_row(coin, day_number) for coin in coins for day_number in (1, 2)
        ]
        lake.silver.append(make_history_df(spark, *rows))
    clustered_table = Lake.scratch(spark).silver
    cluster_by_coin(lake.silver, clustered_table, 2)

    assert_same_rows(clustered_table.read(), lake.silver.read())
    file_assignments = rows_of(
        with_file_numbers(clustered_table).select("coin_id", "file_no").distinct()
    )
    assert file_assignments == [("Z", 1), ("a", 1), ("b", 2), ("c", 2), ("é", 3)]


def test_archives_only_old_partitions_fully_loaded_into_silver(spark, lake):
    rows = [
        raw("a", 1),
        raw("a", 1),
        raw("bad", 1, 0.0),
        raw("a", 2),
        raw("b", 2),
        raw("a", 3),
    ]
    store_snapshots(make_bronze_df(spark, *rows, raw(snapshot_date="?")), lake.bronze)
    lake.silver.append(
        make_history_df(spark, make_silver_row("a", 1), make_silver_row("a", 2))
    )
    archive = Lake.scratch(spark)
    assert archive_old_partitions(lake, archive, day(3)) == {
        "archived": [day(1)],
        "held": [day(2)],
    }

    store_snapshots(make_bronze_df(spark, raw("a", 1)), lake.bronze)
    for _ in range(2):
        archive_old_partitions(lake, archive, day(3))
    assert rows_of(get_archive_status(lake, archive, day(3))) == [
        (None, "live", 0, 1, 0),
        (day(1), "archived", 0, 0, 4),
        (day(2), "held", 1, 2, 0),
        (day(3), "live", 1, 1, 0),
    ]
    assert read_bronze_with_archives(lake).count() == 8
    with pytest.raises(ValueError, match="its own archive"):
        archive_old_partitions(lake, Lake(spark, f"{lake.root}/."), day(3))


def test_archives_partition_in_one_step_despite_interrupted_append_to_another(
    spark, lake
):
    store_snapshots(make_bronze_df(spark, raw("a", 1), raw("a", 2)), lake.bronze)
    lake.silver.append(
        make_history_df(spark, make_silver_row("a", 1), make_silver_row("a", 2))
    )
    with stopped_amid_commit(lake.bronze.path, "true"), pytest.raises(Stopped):
        store_snapshots(make_bronze_df(spark, raw("b", 2)), lake.bronze)

    assert archive_old_partitions(lake, Lake.scratch(spark), day(3))["archived"] == [
        day(1),
        day(2),
    ]
    assert lake.bronze.dates() == {day(2)}
    assert rows_of(read_bronze_with_archives(lake).select("coin_id", "dt")) == [
        ("a", day(1)),
        ("a", day(2)),
    ]

"""Naming convention and Bronze partition paths for extractor run files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName, as_column
from coinstrata.functions.times import format_compact_timestamp, readable_time

# A run file is <dataset>/dt=YYYY-MM-DD/<dataset>_YYYYMMDDThhmmssZ.parquet.
DATASET = "coins_markets"


def _file_name_pattern(extension: str) -> str:
    return rf"\A{DATASET}_(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.{extension}\z"


def _rewrite_file_name(name: ColumnOrName, replacement: str, extension: str) -> Column:
    return F.when(
        is_run_file(name, extension),
        F.regexp_replace(name, _file_name_pattern(extension), replacement),
    )


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def run_file_name(timestamp: ColumnOrName) -> Column:
    """Build the file name for a run at the given timestamp."""
    return F.concat(
        F.lit(f"{DATASET}_"), format_compact_timestamp(timestamp), F.lit(".parquet")
    )


def is_run_file(name: ColumnOrName, extension: str = "parquet") -> Column:
    """Check whether the entire name matches the run file pattern."""
    return as_column(name).rlike(_file_name_pattern(extension))


def extract_file_date(name: ColumnOrName) -> Column:
    """Extract a ``YYYY-MM-DD`` string from the file name, without validating the date."""
    return _rewrite_file_name(name, "$1-$2-$3", "parquet")


def extract_file_timestamp(name: ColumnOrName, extension: str = "parquet") -> Column:
    """Parse the timestamp in a run file name; null for other names and invalid timestamps."""
    return readable_time(_rewrite_file_name(name, "$1-$2-$3T$4:$5:$6Z", extension))


def object_path(name: ColumnOrName) -> Column:
    """Build a run file's path relative to the Bronze root; null for other names."""
    return F.concat(F.lit(f"{DATASET}/dt="), extract_file_date(name), F.lit("/"), name)

"""Versioned Gold releases, for readers that must never see a partial refresh.

A release is an immutable directory containing both Gold tables. It is published atomically by
creating one marker file, so readers see either both old or both new tables, even if the job is
interrupted. Old releases stay readable until an operator removes them.
"""

import dataclasses
from uuid import uuid4

from coinstrata.gold.tables import GoldReport, write_gold
from coinstrata.sources import files
from coinstrata.sources.lake import Lake

_RELEASES_DIR = "releases"
_PUBLISH_MARKERS_DIR = f"{_RELEASES_DIR}/_published"


def _get_release_lake(lake: Lake, name: str) -> Lake:
    return dataclasses.replace(
        lake, root=lake.path(f"{_RELEASES_DIR}/{name}"), database=None
    )


def publish_release(lake: Lake) -> GoldReport:
    """Build both Gold tables from Silver in a new directory, then make it the current release."""
    published = files.list_dir(lake.spark, lake.path(_PUBLISH_MARKERS_DIR))
    version = int(published[-1].partition("-")[0]) + 1 if published else 1
    name = f"{version:010}-{uuid4().hex}"
    report = write_gold(lake.silver.read(), _get_release_lake(lake, name))
    files.create_marker(lake.spark, lake.path(f"{_PUBLISH_MARKERS_DIR}/{name}"))
    return report


def open_release(lake: Lake) -> Lake:
    """Return the current release, a consistent snapshot of ``overview`` and ``performance``."""
    published = files.list_dir(lake.spark, lake.path(_PUBLISH_MARKERS_DIR))
    if not published:
        raise ValueError(f"{lake.root} has no published release")
    return _get_release_lake(lake, published[-1])

"""Track a table's versioned change folders and select the ones to read or compact."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from priceflow.sources import files

REPLACE = "replace"
APPEND = "append"
INSERT = "insert"
UPSERT = "upsert"

# Number of changes at one level that are compacted into a single change at the next level.
COMPACTION_FAN_IN = 8

_SUCCESS_MARKER_PATTERN = re.compile(
    r"/(write=(\d+)/change=([a-z]+)-([^/]*))/_SUCCESS$"
)
_COMPACTION_PATTERN = re.compile(r"fold~(\d+)~(\d+)")


class Change(NamedTuple):
    """A committed write. A compaction supersedes earlier changes in its group (additions or upserts) from `first` on."""

    number: int
    kind: str
    batch: str
    folder: str
    level: int
    first: int


def _get_version_path(table_folder: str, version: int) -> str:
    return f"{table_folder}/write={version:09d}"


def _find_next_free_version(
    spark: SparkSession, table_folder: str, version: int
) -> int:
    while files.exists(spark, _get_version_path(table_folder, version)):
        version += 1
    return version


def get_next_change_path(
    spark: SparkSession, table_folder: str, version: int, kind: str, batch: str
) -> str:
    """Return the output path for the next change after `version`. Versions of uncommitted writes are not reused."""
    return f"{_get_version_path(table_folder, _find_next_free_version(spark, table_folder, version + 1))}/change={kind}-{batch}"


def _parse_change(table_folder: str, marker_path: str) -> Change:
    relative_path, version, kind, batch = _SUCCESS_MARKER_PATTERN.search(
        marker_path
    ).groups()
    level, first_version = (
        compaction.groups()
        if (compaction := _COMPACTION_PATTERN.fullmatch(batch))
        else (0, version)
    )
    return Change(
        int(version),
        kind,
        batch,
        f"{table_folder}/{relative_path}",
        int(level),
        int(first_version),
    )


def list_committed_changes(
    spark: SparkSession, table_folder: str, cached: Sequence[Change]
) -> list[Change]:
    """List all committed changes, oldest first, scanning only versions newer than the `cached` changes."""
    if cached:
        versions = range(
            cached[-1].number + 1,
            _find_next_free_version(spark, table_folder, cached[-1].number + 1),
        )
        folders = [_get_version_path(table_folder, version) for version in versions]
    else:
        folders = [f"{table_folder}/write=*"]
    markers = (
        marker
        for folder in folders
        for marker in files.matching(spark, f"{folder}/*/_SUCCESS")
    )
    return [*cached, *sorted(_parse_change(table_folder, marker) for marker in markers)]


def get_active_changes(changes: Sequence[Change]) -> tuple[list[Change], list[Change]]:
    """Return the additions and upserts not superseded by a later replacement or compaction, oldest first."""
    additions, upserts = [], []
    for change in reversed(changes):
        newer_changes = upserts if change.kind == UPSERT else additions
        if change.number < (newer_changes[-1].first if newer_changes else math.inf):
            newer_changes.append(change)
        if change.kind == REPLACE:
            break
    return additions[::-1], upserts[::-1]


def plan_compaction(changes: Sequence[Change]) -> tuple[list[Change], str, str] | None:
    """Return the next changes to compact with the output kind and batch name, or None if no compaction is due."""
    for kind, group in zip((APPEND, UPSERT), get_active_changes(changes)):
        candidates = [
            change
            for change in group
            if change.level <= group[-1].level and change.kind != REPLACE
        ]
        if len(candidates) >= COMPACTION_FAN_IN:
            return candidates, kind, f"fold~{group[-1].level + 1}~{candidates[0].first}"
    return None

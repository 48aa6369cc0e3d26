"""Versioned output folders with atomic commits.

Each write goes to a new numbered subfolder, which becomes visible once its commit marker exists.
Nothing is overwritten or deleted, so a failed job leaves the previous output intact, and a job
can read the output it is replacing. Each folder supports only one writer at a time.

A ``full`` version supersedes all earlier ones, an ``increment`` adds to them, and a compacted
``since-<n>`` version supersedes the increments from version ``n`` onward.

From version 100 onward, versions are grouped into generation folders. Readers scan from newest to
oldest and list only the generations that contain a live version, so old ones add no listing cost.
"""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rostersift.sources import filesystem

COMMIT_MARKER = "_COMMITTED"
FULL, INCREMENT = "full", "increment"
# Versions per generation folder at each nesting level, outermost first.
GENERATION_SIZES = (10_000, 100)

_VERSION_PATTERN = r"v(\d{9})-(?:increment|since-(\d{9})|full(?:-in-(\d+))?)"
_GENERATION_PATTERN = r"g(\d{9})-(\d{9})"
# Matches a version's path relative to its output folder.
VERSION_PATH_PATTERN = rf"(?:/{_GENERATION_PATTERN})*/{_VERSION_PATTERN}"


@contextmanager
def new_version(spark: SparkSession, folder: str, kind: str = FULL) -> Iterator[str]:
    """Yield the path to write to, and commit it if the block exits without an error."""
    path = build_version_path(folder, get_next_version_number(spark, folder), kind)
    yield path
    filesystem.touch(spark, f"{path}/{COMMIT_MARKER}")


def build_version_path(folder: str, version: int, kind: str) -> str:
    """Build the path of a version within its output folder."""
    generation_starts = {
        size: version - version % size for size in GENERATION_SIZES if version >= size
    }
    generations = (
        f"g{start:09d}-{start + size - 1:09d}"
        for size, start in generation_starts.items()
    )
    return "/".join([folder, *generations, f"v{version:09d}-{kind}"])


def make_compacted_kind(path: str) -> str:
    """Return the kind for a version that supersedes the live increments from ``path`` onward."""
    return f"since-{_get_first_covered_version(path):09d}"


def make_bucketed_kind(bucket_count: int) -> str:
    """Return the kind for a full version hashed into ``bucket_count`` buckets."""
    return f"{FULL}-in-{bucket_count}"


def parse_bucket_count(path: str) -> int:
    """Return a version's bucket count, or 0 if it is not bucketed."""
    return int(_parse_version_path(path)[3] or 0)


def number_of(path: str) -> int:
    """Return the version number in a path. Version numbers increase with every write."""
    return int(_parse_version_path(path)[1])


def get_next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the version number for the next write."""
    return next(map(number_of, _iter_versions_desc(spark, folder)), 0) + 1


def list_live_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of committed versions that have not been superseded, oldest first."""
    live_paths = []

    def get_upper_bound() -> float:
        return _get_first_covered_version(live_paths[-1]) if live_paths else math.inf

    for path in _iter_versions_desc(spark, folder, get_upper_bound):
        if filesystem.exists(spark, f"{path}/{COMMIT_MARKER}"):
            live_paths.append(path)
    return live_paths[::-1]


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    live_paths = list_live_versions(spark, folder)
    if not live_paths:
        raise FileNotFoundError(f"Nothing has been saved in {folder}")
    return live_paths[-1]


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths that no new reader needs, oldest first, for a retention policy to expire."""
    live_paths = list_live_versions(spark, folder)
    older_paths = _iter_versions_desc(
        spark, folder, lambda: number_of(live_paths[-1]) if live_paths else 0
    )
    return [path for path in older_paths if path not in live_paths][::-1]


def _iter_versions_desc(
    spark: SparkSession,
    folder: str,
    get_upper_bound: Callable[[], float] = lambda: math.inf,
) -> Iterator[str]:
    """Yield version paths, newest first, below an upper bound that may decrease while iterating."""
    entries = []
    for name in filesystem.children(spark, folder):
        if generation := re.fullmatch(_GENERATION_PATTERN, name):
            entries.append((int(generation[2]), int(generation[1]), name))
        elif _parse_version_path(name):
            entries.append((number_of(name), number_of(name), name))
    for _, first_version, name in sorted(entries, reverse=True):
        if first_version < get_upper_bound():
            path = f"{folder}/{name}"
            yield from (
                [path]
                if _parse_version_path(name)
                else _iter_versions_desc(spark, path, get_upper_bound)
            )


def _get_first_covered_version(path: str) -> int:
    """Return the lowest version number that this version covers, or 0 for a full version."""
    match = _parse_version_path(path)
    return 0 if FULL in match[0] else int(match[2] or match[1])


def _parse_version_path(path: str) -> re.Match | None:
    return re.fullmatch(_VERSION_PATTERN, path.rpartition("/")[2])

"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names and never modifies other files. A file becomes visible
only when a committed index references it, so failed or retried tasks are safe.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs


def unique_name(suffix: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def create(folder_uri: str, name: str) -> pa.NativeFile:
    """Create a file and open it for writing."""
    filesystem, folder = _resolve(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_for_ranges(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access, so that ``read_at`` fetches only the requested bytes."""
    filesystem, folder = _resolve(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]], max_gap: int, max_length: int
) -> Iterator[tuple[int, int, slice]]:
    """Merge sorted (start, length) ranges into reads, yielding (start, stop, slice of ``ranges``).

    A read spans gaps of up to ``max_gap``. It exceeds ``max_length`` only if a single range does.
    """
    first = 0
    while first < len(ranges):
        start = ranges[first][0]
        stop = sum(ranges[first])
        last = first + 1
        while (
            last < len(ranges)
            and ranges[last][0] <= stop + max_gap
            and sum(ranges[last]) <= start + max_length
        ):
            stop = max(stop, sum(ranges[last]))
            last = last + 1
        yield start, stop, slice(first, last)
        first = last


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

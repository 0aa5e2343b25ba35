"""Version files: small, numbered manifests that list a table's data folders."""

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from guildhall.storage.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a version since this job opened the table."""


@dataclass(frozen=True)
class Version:
    """The metadata of one table snapshot. Version 0 means that the table doesn't exist.

    ``layout`` tells readers how to open the folders, and ``properties`` holds small values, such as
    the last assigned id, that must be committed atomically with the data.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    partitioned: bool = False
    layout: dict[str, Any] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


def read_version(table_folder: Folder, number: int) -> Version:
    """Read the version with the given number."""
    return (
        Version(**json.loads(table_folder.read_text(_file_name(number))))
        if number
        else Version()
    )


def latest_version(table_folder: Folder) -> Version:
    """Find the latest version by binary search, as streams create too many to list on every open."""
    low, high = 0, 1
    while table_folder.has(_file_name(high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if table_folder.has(_file_name(mid)):
            low = mid
        else:
            high = mid
    return read_version(table_folder, low)


def write_version(table_folder: Folder, version: Version) -> None:
    """Commit a version file, raising ``ConcurrentWriteError`` if its number already exists."""
    try:
        table_folder.publish_text(
            _file_name(version.number), json.dumps(asdict(version), indent=1)
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{table_folder.uri} changed while in use"
        ) from error


def _file_name(number: int) -> str:
    return f"_versions/{number:08}.json"

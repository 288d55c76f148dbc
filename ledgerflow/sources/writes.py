"""Write directory naming: ``v`` (full version) or ``a`` (append), a sequence number, and an optional label."""

import re
from collections.abc import Iterable, Iterator

from ledgerflow.sources.filesystem import Location

COMMIT_MARKER = "_COMPLETE"
WRITE_NAME_PATTERN = re.compile(r"[av](?P<number>\d{8})(-(?P<label>.+))?")


def list_started_writes(
    root: Location, prefix: str, label: str | None = None
) -> list[re.Match]:
    """Return the parsed names of the writes under ``root``, committed or not, newest first."""
    return list(
        filter(
            None,
            map(
                WRITE_NAME_PATTERN.fullmatch,
                root.glob(f"{prefix}????????{_label_suffix(label) or '*'}"),
            ),
        )
    )


def filter_committed_writes(
    root: Location, writes: Iterable[re.Match]
) -> Iterator[re.Match]:
    return (
        write for write in writes if (root / f"{write[0]}/{COMMIT_MARKER}").exists()
    )


def next_write_folder(
    root: Location, prefix: str, label: str | None, moved_write: re.Match | None = None
) -> Location:
    """Return the next write directory, numbered after those in ``root`` and any ``moved_write`` stored elsewhere."""
    used_numbers = [
        int(write["number"])
        for write in (*list_started_writes(root, prefix)[:1], moved_write)
        if write
    ]
    return (
        root / f"{prefix}{max(used_numbers, default=0) + 1:08d}{_label_suffix(label)}"
    )


def _label_suffix(label: str | None) -> str:
    if label and not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, _ and -, not {label!r}"
        )
    return f"-{label}" if label else ""

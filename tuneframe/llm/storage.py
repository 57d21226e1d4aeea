"""Files that tasks write and read themselves, in the folder Spark also uses."""

from __future__ import annotations

from pyarrow.fs import FileSystem

# Addresses that Hadoop and Arrow write differently for the same store.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow knows it."""
    scheme, colon, rest = folder.partition("://")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """(file system, path in it) of a folder that Spark names `folder`."""
    return FileSystem.from_uri(arrow_address(folder))

"""Direct file access from tasks, for formats and file names that Spark's writers do not support."""

from __future__ import annotations

from pyarrow import fs

from lacuna.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified ``folder`` URI to a PyArrow file system and a path within it."""
    if not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    filesystem = fs.LocalFileSystem()
    path = "/" + folder.removeprefix("file:").lstrip("/")
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(
            f"{folder} does not exist on this machine; use a folder that all executors share"
        )
    return filesystem, path

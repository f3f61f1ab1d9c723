"""Files that tasks write and read in ranges, in any store pyarrow reaches."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyarrow import fs


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it. Local paths may come as ``file:/x``,
    which is how Spark reports them."""
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(url.path)
    return fs.FileSystem.from_uri(path)

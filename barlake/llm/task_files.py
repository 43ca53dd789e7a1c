"""File writes and byte-range reads from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to a unique file name and reports that name in its output. Spark keeps the output of
only one attempt, so orphaned files from failed or speculative attempts are never referenced.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def generate_file_name(subdir: str) -> str:
    return f"{subdir}/{uuid.uuid4().hex}"


def create(base_dir: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(base_dir, file_name)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


class RangeReader:
    """Reads byte ranges from files in a directory, keeping the most recently used file open."""

    def __init__(self, base_dir: str):
        self._folder = base_dir
        self._name = None
        self._file = None

    def read(self, file_name: str, offset: int = 0, length: int | None = None) -> bytes:
        if file_name != self._name:
            self.close()
            file_system, path = _resolve_path(self._folder, file_name)
            self._name, self._file = file_name, file_system.open_input_file(path)
        return self._file.read_at(
            self._file.size() - offset if length is None else length, offset
        )

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None


def _resolve_path(base_dir: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{base_dir}/{file_name}"), safe="/:@")
    )

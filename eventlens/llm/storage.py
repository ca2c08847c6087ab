"""Binary file I/O for tasks that use a shared folder.

Each task attempt writes to a unique file name and records that name in its output rows. Readers
only use rows that Spark committed, so a file orphaned by a lost executor is never read.
"""

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

# A record's location, as a Spark DDL string and as an Arrow type.
ADDRESS_DDL = "struct<file: string, offset: bigint, length: bigint>"
ADDRESS_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

_FILE_BYTES = 1 << 30
_MAX_OPEN_FILES = 64


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` with Spark's Hadoop configuration and return an Arrow-compatible URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub("^s3a:", "s3:", qualified.toUri().toASCIIString()).rstrip("/")


def create(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 22)


def memory_map_file(uri: str) -> pa.NativeFile:
    """Memory-map a file on a mounted file system, or open a remote file for random access."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def read_partition(table_uri: str, partition: str) -> pa.Table | None:
    """Read a small ``partition`` of a Parquet table, or return None if it has no data."""
    filesystem, path = fs.FileSystem.from_uri(table_uri)
    listing = filesystem.get_file_info(
        fs.FileSelector(f"{path}/{partition}", allow_not_found=True)
    )
    if not listing and filesystem.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"this task can't reach {table_uri}")
    files = [file.path for file in listing if file.extension == "parquet"]
    tables = [
        pq.ParquetFile(file, filesystem=filesystem).read(use_threads=False)
        for file in files
    ]
    return pa.concat_tables(tables) if tables else None


def read_batches(
    table_uri: str, columns: list[str], batch_size: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Yield all rows of a Parquet table as record batches, in a deterministic order."""
    filesystem, path = fs.FileSystem.from_uri(table_uri)
    listing = filesystem.get_file_info(fs.FileSelector(path))
    for file in sorted(file.path for file in listing if file.extension == "parquet"):
        with pq.ParquetFile(file, filesystem=filesystem) as reader:
            yield from reader.iter_batches(
                batch_size, columns=columns, use_threads=False
            )


class RecordAppender:
    """Appends records to one task's rolling files. Each file starts with ``header(name)``."""

    def __init__(
        self, folder: str, suffix: str, header: Callable[[str], bytes] = lambda _: b""
    ):
        self._folder = folder
        self._suffix = suffix
        self._preamble = header
        self._stream: pa.NativeFile | None = None
        self._name = ""
        self._size = 0

    def append(self, record: bytes) -> dict:
        """Write ``record`` and return its ``file``, ``offset`` and ``length``."""
        if self._stream is None or self._size >= _FILE_BYTES:
            self.close()
            self._name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{self._suffix}"
            self._stream = create(f"{self._folder}/{self._name}")
            self._size = self._stream.write(self._preamble(self._name))
        address = {"file": self._name, "offset": self._size, "length": len(record)}
        self._size += self._stream.write(record)
        return address

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class RangeReader:
    """Reads byte ranges from the files in a folder, with a FIFO cache of open file handles."""

    def __init__(self, folder: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._files: dict[str, pa.NativeFile] = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file not in self._files:
            if len(self._files) == _MAX_OPEN_FILES:
                self._files.pop(next(iter(self._files))).close()
            self._files[file] = self._system.open_input_file(f"{self._folder}/{file}")
        data = self._files[file].read_at(length, offset)
        if len(data) != length:
            raise ValueError(f"{file} ends before byte {offset + length}")
        return data

    def close(self) -> None:
        while self._files:
            self._files.popitem()[1].close()

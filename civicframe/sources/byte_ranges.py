"""List directories and read raw byte ranges of files on executors.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and either read a file in full
or alter its bytes. Arrow filesystems have none of these limitations.
"""

from collections.abc import Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, timestamp_micros

from civicframe.sources.filesystem import Folder

_BYTES_PER_BATCH = 16 * 2**20
_NAMES_PER_BATCH = 10_000
_LOOK_AHEAD_BYTES = 2**16


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file or directory (non-recursively) as ``file_name``, ``modified_at``, ``n_bytes`` and ``location``.

    Hadoop's ``.crc`` checksum sidecars are the only files excluded.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise ValueError(f"There is no file or folder {path}.")
    uri = folder.uri()

    def list_file_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        entry = filesystem.get_file_info(root)
        entries = (
            [entry]
            if entry.is_file
            else filesystem.get_file_info(fs.FileSelector(root))
        )
        checksum_names = {f".{entry.base_name}.crc" for entry in entries}
        files = (
            entry
            for entry in entries
            if entry.is_file and entry.base_name not in checksum_names
        )
        for batch in batched(files, _NAMES_PER_BATCH):
            columns = zip(
                *[
                    (file.base_name, file.mtime_ns // 1000, file.size, file.path)
                    for file in batch
                ]
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), ["file_name", "micros", "n_bytes", "path"]
            )

    files = spark.range(0, 1, 1, 1).mapInArrow(
        list_file_batches,
        "file_name string, micros bigint, n_bytes bigint, path string",
    )
    modified_at = timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at")
    return files.select(
        "file_name", modified_at, "n_bytes", array(lit(uri), "path").alias("location")
    )


def read_ranges(
    df: DataFrame, start: Column, end: Column, whole_lines: bool = False
) -> DataFrame:
    """Read a byte range from the file at ``location``, adding its ``content`` and start ``offset`` as columns.

    With ``whole_lines``, both offsets are first aligned forward to a line boundary. A null location gives null content.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(lambda uri: fs.FileSystem.from_uri(uri)[0])

        def read_range(
            location: list[str] | None, bounds: list[int]
        ) -> tuple[int, bytes | None]:
            if location is None:
                return 0, None
            with get_filesystem(location[0]).open_input_file(location[1]) as file:
                start_offset, end_offset = (
                    [_find_next_line_start(file, offset) for offset in bounds]
                    if whole_lines
                    else bounds
                )
                return start_offset, file.read_at(
                    end_offset - start_offset, start_offset
                )

        for batch in batches:
            buffer, n_bytes = [], 0
            for n_read, request in enumerate(
                zip(batch["location"].to_pylist(), batch["ends"].to_pylist()), 1
            ):
                buffer.append(read_range(*request))
                n_bytes += len(buffer[-1][1] or b"")
                if n_bytes >= _BYTES_PER_BATCH or n_read == len(batch):
                    offsets, contents = zip(*buffer)
                    output_batch = batch[n_read - len(buffer) : n_read].append_column(
                        "offset", pa.array(offsets)
                    )
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    buffer, n_bytes = [], 0

    ranges = df.withColumn("ends", array(start, end))
    schema = ranges.withColumns(
        {"offset": lit(None).cast("bigint"), "content": lit(None).cast("binary")}
    ).schema
    return ranges.mapInArrow(read_batches, schema).drop("ends")


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if (
            newline_index := file.read_at(_LOOK_AHEAD_BYTES, offset - 1).find(b"\n")
        ) >= 0:
            return offset + newline_index
        offset += _LOOK_AHEAD_BYTES
    return min(offset, file.size())

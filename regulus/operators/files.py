"""Write exact-named files and deterministic zip archives from executors.

Spark's file sinks choose their own file names, but report parts need exact
names. These writers run inside ``mapInPandas``: each task writes its rows'
files to a temporary name next to the target and renames them into place, so
a retried or lost task never leaves a half-written report under its final
name. Paths may be local, ``file:``, HDFS or object-store URIs (through
pyarrow's file systems).
"""

from __future__ import annotations

import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.session import run_folder, ship_package

# Fixed member time stamp, so the same parts always give the same archive bytes.
# In a zip file's terms: the time, midnight, and the day, 1 January 1980.
ZIP_TIME = (0, 33)
# From here on in an archive, places take eight bytes.
FAR = (1 << 31) - 1
CHUNK = 1 << 20


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[len("file:"):]
    return fs.LocalFileSystem(), path


def _parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def _replace_atomically(filesystem, tmp: str, final: str) -> None:
    filesystem.move(tmp, final)


def write_bytes(path: str, data: bytes, replace: bool = False) -> int:
    """Write ``data`` to ``path`` through a temporary file and a rename.

    An existing file is left alone when it already holds ``data``; with
    other content it is an error unless ``replace`` is set.
    """
    filesystem, local = _filesystem(path)
    filesystem.create_dir(_parent(local), recursive=True)
    info = filesystem.get_file_info(local)
    if info.type.name == "File" and not replace:
        with filesystem.open_input_stream(local) as f:
            if f.read() == data:
                return len(data)
        raise FileExistsError(f"{path} exists with other content")
    tmp = f"{local}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    _replace_atomically(filesystem, tmp, local)
    return len(data)


def _same_bytes(filesystem, a: str, b: str) -> bool:
    with filesystem.open_input_stream(a) as left, filesystem.open_input_stream(b) as right:
        while True:
            chunk = left.read(CHUNK)
            if chunk != right.read(CHUNK):
                return False
            if not chunk:
                return True


def write_stream(path: str, pieces: Iterator[bytes]) -> int:
    """Write pieces, one after the other, as the file at ``path``, under the rules of :func:`write_bytes`."""
    filesystem, local = _filesystem(path)
    filesystem.create_dir(_parent(local), recursive=True)
    tmp, size = f"{local}.{uuid.uuid4().hex}.tmp", 0
    with filesystem.open_output_stream(tmp) as out:
        for piece in pieces:
            out.write(piece)
            size += len(piece)
    if filesystem.get_file_info(local).type.name != "File":
        _replace_atomically(filesystem, tmp, local)
        return size
    same = _same_bytes(filesystem, tmp, local)
    filesystem.delete_file(tmp)
    if not same:
        raise FileExistsError(f"{path} exists with other content")
    return size


def read_bytes(path: str) -> bytes:
    with open_bytes(path) as f:
        return f.read()


def open_bytes(path: str):
    """The file at ``path`` as a stream."""
    filesystem, local = _filesystem(path)
    return filesystem.open_input_stream(local)


def list_names(folder: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    from pyarrow import fs

    filesystem, local = _filesystem(folder)
    return [info.base_name for info in filesystem.get_file_info(fs.FileSelector(local, allow_not_found=True))]


def write_files(
    rows: DataFrame, path_col: str = "path", content_col: str = "content", replace: bool = False
) -> DataFrame:
    """Write each row's content (string or binary) to its path.

    Returns the rows without the content and with ``bytes`` written, so the
    caller keeps its metadata without computing the rows a second time.
    """
    kept = [f for f in rows.schema.fields if f.name != content_col]
    schema = T.StructType(kept + [T.StructField("bytes", T.LongType())])
    names = [f.name for f in kept]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = []
            for path, content in zip(batch[path_col], batch[content_col]):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
                sizes.append(write_bytes(path, data, replace))
            out = batch[names].copy()
            out["bytes"] = pd.Series(sizes, dtype="int64", index=batch.index)
            yield out

    ship_package(rows.sparkSession)
    return rows.mapInPandas(write, schema)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """The documents whose pieces are the rows: each one's path, and its rows as they arrive."""

    def runs() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            start, paths = 0, batch.column("path").to_pylist()
            for path, same in groupby(paths):
                size = sum(1 for _ in same)
                yield path, batch.slice(start, size)
                start += size

    for path, found in groupby(runs(), itemgetter(0)):
        yield path, (rows for _, rows in found)


def _from_pieces(pieces: DataFrame, finish, field: T.StructField) -> DataFrame:
    """One row per document: the values of its last piece, and in ``field`` what ``finish`` makes of path and contents."""
    kept = [f for f in pieces.schema.fields if f.name != "content"]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, found in _documents(batches):
            last = None

            def contents() -> Iterator[bytes]:
                nonlocal last
                for rows in found:
                    last = rows.slice(len(rows) - 1)
                    yield "".join(rows.column("content").to_pylist()).encode("utf-8")

            made = pa.array([finish(path, contents())])
            yield pa.RecordBatch.from_arrays([*(last.column(name) for name in names), made], [*names, field.name])

    ship_package(pieces.sparkSession)
    return pieces.mapInArrow(run, T.StructType([*kept, field]))


def write_pieces(pieces: DataFrame) -> DataFrame:
    """Write documents that come in pieces: rows of ``path`` and ``content``, in order and side by side in one task.

    A task holds a batch of pieces, never a document. Returns each document's
    last row without the content and with the ``bytes`` written.
    """
    return _from_pieces(pieces, write_stream, T.StructField("bytes", T.LongType()))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Documents that come in pieces (see :func:`write_pieces`), each put together in ``content``. A task holds one at a time."""
    return _from_pieces(pieces, lambda path, contents: b"".join(contents).decode("utf-8"), T.StructField("content", T.StringType()))


def deflate(path: str, target: str) -> tuple[int, int, int]:
    """Compress the file at ``path`` into ``target``; returns its checksum and its bytes before and after."""
    (source, inside), (filesystem, local) = _filesystem(path), _filesystem(target)
    filesystem.create_dir(_parent(local), recursive=True)
    packer, crc, size, packed = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS), 0, 0, 0
    with source.open_input_stream(inside) as f, filesystem.open_output_stream(local) as out:
        while chunk := f.read(CHUNK):
            crc, size = zlib.crc32(chunk, crc), size + len(chunk)
            packed += out.write(packer.compress(chunk))
        packed += out.write(packer.flush())
    return crc, size, packed


def write_zip(archive: str, members: list[tuple[str, str, int, int, int]]) -> int:
    """Put compressed files, each with its name, path and what :func:`deflate` returned, into ``archive``; returns its bytes."""
    filesystem, local = _filesystem(archive)
    filesystem.create_dir(_parent(local), recursive=True)
    tmp, at, directory = f"{local}.{uuid.uuid4().hex}.tmp", 0, b""
    with filesystem.open_output_stream(tmp) as out:
        for name, path, crc, size, packed in members:
            text = name.encode("utf-8")
            # Sizes follow the data (8); names are UTF-8 (2048).
            common = 8 | (0 if name.isascii() else 2048), zipfile.ZIP_DEFLATED, *ZIP_TIME
            head = struct.pack("<4s5H3L2H", b"PK\3\4", 20, *common, 0, 0, 0, len(text), 0) + text
            out.write(head)
            with open_bytes(path) as f:
                while chunk := f.read(CHUNK):
                    out.write(chunk)
            out.write(struct.pack("<4s3L", b"PK\7\x08", crc, packed, size))
            far = at > FAR
            version, extra = (45, struct.pack("<2HQ", 1, 8, at)) if far else (20, b"")
            directory += struct.pack(
                "<4s2B5H3L5H2L", b"PK\1\2", version, 3, version, *common, crc, packed, size,
                len(text), len(extra), 0, 0, 0, 0o644 << 16, 0xFFFFFFFF if far else at,
            ) + text + extra
            at += len(head) + packed + 16
        out.write(directory)
        count, length = len(members), len(directory)
        if count > 0xFFFF or at > FAR:
            out.write(struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, count, count, length, at))
            out.write(struct.pack("<4sLQL", b"PK\6\7", 0, at + length, 1))
        few = min(count, 0xFFFF)
        out.write(struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, few, few, length, min(at, 0xFFFFFFFF), 0))
    _replace_atomically(filesystem, tmp, local)
    return filesystem.get_file_info(local).size


def write_archives(rows: DataFrame) -> DataFrame:
    """Rows of (archive, member_names, member_paths) become zip files; returns (archive, size).

    Members are compressed side by side, into a folder of this run, so the task that
    writes an archive only copies bytes.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "deflated")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, at, name, path in batch.itertuples(index=False):
                packed = f"{folder}/{uuid.uuid4().hex}"
                yield pd.DataFrame([(archive, at, name, packed, *deflate(path, packed))], columns=fields)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = [write_zip(archive, [tuple(m.values())[1:] for m in members]) for archive, members in zip(batch["archive"], batch["members"])]
            yield pd.DataFrame({"archive": batch["archive"], "size": pd.Series(sizes, dtype="int64")})

    ship_package(spark)
    fields = ["archive", "at", "name", "path", "crc", "bytes", "packed"]
    members = rows.select("archive", F.posexplode(F.arrays_zip(F.col("member_names").alias("name"), F.col("member_paths").alias("path"))))
    members = members.select("archive", F.col("pos").alias("at"), "col.name", "col.path")
    # By number, so that small rows with much work behind them aren't put together in one task.
    members = members.repartition(int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    packed = members.mapInPandas(pack, "archive string, at int, name string, path string, crc long, bytes long, packed long")
    whole = packed.groupBy("archive").agg(F.array_sort(F.collect_list(F.struct(*fields[1:]))).alias("members"))
    return whole.mapInPandas(write, "archive string, size long")


def make_folder(path: str) -> None:
    filesystem, local = _filesystem(path)
    filesystem.create_dir(local, recursive=True)

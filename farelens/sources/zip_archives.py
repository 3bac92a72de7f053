"""Quarterly fare archives stored as ZIP files, turned into archive text lines.

Spark's file sources do not decode ZIP, and an archive cannot be split, so each
archive is read by one task: Spark lists the files, and a map step opens each
one as a seekable stream where it runs and emits its members' lines in bounded
chunks. Neither the archive nor a member is ever held whole, whatever its size.
The result has the ``archive_lines`` layout, which the archive parser reads.

Streams are opened by Arrow's file systems: local or mounted folders, HDFS,
S3 and Google Cloud Storage.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from typing import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.schemas import ARCHIVE_LINES
from farelens.sources.archives import select_archives

CHUNK_LINES = 50_000
_COLUMNS = ["archive", "member", "member_no", "line_no", "line"]

# What the ZIP reader raises on damaged, encrypted or unknown content: an OSError or
# LZMAError comes from bzip2 or LZMA data.
_DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)


class UnreadableFile(Exception):
    """The file itself could not be read. That fails the task, which Spark retries."""


class _Stored:
    """A stored file whose read errors can be told from errors in its content."""

    def __init__(self, stream) -> None:
        self.stream = stream

    def __enter__(self) -> _Stored:
        return self

    def __exit__(self, *_) -> None:
        self.stream.close()

    def __getattr__(self, name: str):
        return getattr(self.stream, name)

    def read(self, size: int = -1) -> bytes:
        try:
            return self.stream.read(None if size < 0 else size)
        except OSError as error:
            raise UnreadableFile(str(error)) from error


def _open(path: str) -> _Stored:
    # Hadoop's S3 schemes name the same store that Arrow calls s3.
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path))
    try:
        store, name = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
        return _Stored(store.open_input_file(name))
    except OSError as error:
        raise UnreadableFile(str(error)) from error


def _is_whole(path: str) -> bool:
    """Whether every member decompresses and matches its checksum."""
    try:
        with _open(path) as stream, zipfile.ZipFile(stream) as archive:
            return archive.testzip() is None
    except _DAMAGED:
        return False


def _lines(path: str, name: str) -> Iterator[tuple]:
    with _open(path) as stream, zipfile.ZipFile(stream) as archive:
        members = [i for i in archive.infolist() if not i.is_dir()]
        for member_no, info in enumerate(members, start=1):
            with archive.open(info) as handle:
                text = io.TextIOWrapper(handle, encoding="utf-8", errors="replace", newline="")
                for line_no, line in enumerate(text, start=1):
                    yield name, info.filename, member_no, line_no, line.rstrip("\r\n")


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, name in zip(batch["path"], batch["archive"]):
            # A damaged archive stays visible as one empty, nameless member, so the
            # load report lists it as failed instead of never seeing it.
            lines = _lines(path, name) if _is_whole(path) else iter([(name, "", 0, 0, "")])
            rows: list[tuple] = []
            for row in lines:
                rows.append(row)
                if len(rows) >= CHUNK_LINES:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=_COLUMNS)


def read_zip_archives(
    spark: SparkSession,
    path: str,
    glob: str = "*.zip",
    year: int | None = None,
    quarters: Iterable[int] | None = None,
) -> DataFrame:
    """Lines of every member of the ZIP archives under ``path``, in the archive-lines layout.

    Only archives of the wanted ``year`` and ``quarters``, by their names, are opened.
    Each archive is checked whole before its first line is emitted: one that is
    damaged anywhere yields a single empty line of a nameless member, which the
    parser reports as having no CSV member, and the others load.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("path", F.element_at(F.split("path", "/"), -1).alias("archive"))
    )
    return select_archives(files, year, quarters).mapInPandas(_archive_lines, schema=ARCHIVE_LINES)

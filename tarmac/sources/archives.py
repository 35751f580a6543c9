"""ZIP archives of monthly CSV files, read without extracting to disk.

Archives come from a folder tree or from a stored table of blobs (``path``,
``content``).  In a folder, only the tables of contents are read first.  Then each
CSV member is a row of its own, and tasks seek to their members, so the members of
one archive are read in parallel and its size does not matter.  A stored blob is
opened by the task that holds it.  Members are streamed as lines in bounded chunks.
Parsing the lines (headers, quotes, types) then happens in Spark with the same
expressions as raw CSV text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import cut_lineage
from tarmac.sources.csv_text import parsed_lines, split_rejects

LINE_SCHEMA = "path string, member string, line_no long, line string"
CHUNK_LINES = 50_000
MEMBER_KEYS = ("path", "member")


def _opened(path: str) -> zipfile.ZipFile:
    """The archive at ``path``; reading from it fetches only the parts that are needed."""
    from pyarrow import fs

    # Spark writes file:/x and s3a://x where Arrow expects file:///x and s3://x.
    address = re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", quote(path, safe="/:@")))
    system, name = fs.FileSystem.from_uri(address)
    return zipfile.ZipFile(system.open_input_file(name))


def _csv_members(archive: zipfile.ZipFile) -> list[str]:
    return [i.filename for i in archive.infolist() if not i.is_dir() and i.filename.endswith(".csv")]


def _lines(archive: zipfile.ZipFile, path: str, member: str, only_first: bool) -> Iterator[pd.DataFrame]:
    """The lines of a member in chunks; of only the first one, no more than its block is inflated."""
    rows: list[tuple[str, str, int, str]] = []
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
        for number, line in enumerate(text, start=1):
            rows.append((path, member, number, line.rstrip("\r\n")))
            if only_first:
                break
            if len(rows) >= CHUNK_LINES:
                yield pd.DataFrame(rows, columns=["path", "member", "line_no", "line"])
                rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["path", "member", "line_no", "line"])


def _from_blobs(only_first: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                    for member in _csv_members(archive):
                        yield from _lines(archive, path, member, only_first)
    return read


def _from_folder(only_first: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, member in zip(batch["path"], batch["member"]):
                with _opened(path) as archive:
                    yield from _lines(archive, path, member, only_first)
    return read


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            with _opened(path) as archive:
                yield pd.DataFrame([(path, member) for member in _csv_members(archive)], columns=list(MEMBER_KEYS))


def folder_members(spark: SparkSession, root: str) -> DataFrame:
    """The CSV members of every ``.zip`` file under ``root``, recursively: (path, member), one per task."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip").load(root).select("path"))
    members = cut_lineage(files.mapInPandas(_contents, "path string, member string"))
    return members.repartition(max(1, members.count()))


def parsed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every archive under ``root``, parsed, keyed by (path, member, line_no)."""
    members = folder_members(spark, root)
    return parsed_lines(members.mapInPandas(_from_folder(False), LINE_SCHEMA), MEMBER_KEYS, header_lines=members.mapInPandas(_from_folder(True), LINE_SCHEMA))


def parsed_archives(blobs: DataFrame) -> DataFrame:
    """The same for archives held as binary rows (path, content)."""
    blobs = blobs.select("path", "content")
    return parsed_lines(blobs.mapInPandas(_from_blobs(False), LINE_SCHEMA), MEMBER_KEYS, header_lines=blobs.mapInPandas(_from_blobs(True), LINE_SCHEMA))


def ingest_archives(blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed flight records of every archive member and the rejected lines."""
    return split_rejects(parsed_archives(blobs), MEMBER_KEYS)


def archive_records(blobs: DataFrame) -> DataFrame:
    return ingest_archives(blobs)[0]

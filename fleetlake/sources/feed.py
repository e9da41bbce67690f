"""The raw feed: files of JSON arrays of position reports, in day folders.

A feed is handled as a DataFrame ``(path, content, modified_at)``: one row per file, with
``path`` relative to the feed root (``<YYYY-MM-DD>/<name>``). It comes either from a
folder of files (``read_feed_folder``) or from a table that already holds the files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import spread


def _reader(reader, root: str):
    return (
        reader.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .format("text")
        .load(root)
    )


def _as_feed(raw: DataFrame, root: str) -> DataFrame:
    """``(path, content, modified_at)`` with paths relative to ``root``.

    ``_metadata.file_path`` is a URI (file:/..., hdfs://...); the part after the root
    folder is kept.
    """
    tail = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"^.*?" + tail + r"/(.*)$", 1)
    return raw.select(
        rel.alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )


def read_feed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (any depth) as one row; paths are made relative to it.

    ``wholetext`` keeps a file in one row, so one file is parsed by one task and the
    files are spread over all tasks.
    """
    return _as_feed(_reader(spark.read, root), root)


def stream_feed_folder(spark: SparkSession, root: str, files_per_batch: int = 1000) -> DataFrame:
    """The ``.json`` files landing below ``root`` as a stream of feed rows, oldest first.

    The query's checkpoint records every file read, so each file is loaded once.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.json")
    return _as_feed(_reader(reader, root), root)


def json_files(feed: DataFrame) -> DataFrame:
    """Only the ``.json`` files; other names (notes, ``.txt`` dumps) are ignored."""
    return feed.filter(F.col("path").endswith(".json"))


class _RepeatedKey(Exception):
    pass


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def _once(pairs: list) -> dict:
    if len(pairs) != len(found := dict(pairs)):
        raise _RepeatedKey
    return found


_UNREPEATED = json.JSONDecoder(parse_constant=_no_constant, object_pairs_hook=_once)
_LAST_WINS = json.JSONDecoder(parse_constant=_no_constant)


def _repeats_key(text: str) -> bool:
    try:
        _UNREPEATED.decode(text)
    except _RepeatedKey:
        return True
    return False


_OPEN = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*")
_NEXT = re.compile(r"[ \t\n\r]*([,\]])[ \t\n\r]*")


def array_elements(content: str) -> list[str] | None:
    """The JSON text of each element of an array, as received; None unless ``content`` is one
    complete array. Of a key repeated in an object the last value counts, and that element is
    written anew. Elements are decoded one at a time, so a file may be of any size."""
    if not (step := _OPEN.match(content)):
        return None
    end, found = step.end(), []
    closed = content[end : end + 1] == "]" and _NEXT.match(content, end)
    try:
        while not closed:
            at = step.end()
            value, end = _LAST_WINS.raw_decode(content, at)
            text = content[at:end]
            # with one colon for each key left, no key was repeated
            if text.count(":") != (len(value) if isinstance(value, dict) else 0) and _repeats_key(text):
                text = json.dumps(value, ensure_ascii=False)
            found.append(text)
            if not (step := _NEXT.match(content, end)):
                return None
            closed = step[1] == "]" and step
    except ValueError:
        return None
    return found if closed.end() == len(content) else None


_ELEMENTS_PER_BATCH = 10_000
_ELEMENTS = pa.schema([("file", pa.int64()), ("outcome", pa.string()), ("pos", pa.int64()), ("json", pa.string())])


def _element_rows(files: pa.RecordBatch, rows: list[list]) -> pa.RecordBatch:
    file, *cols = [pa.array(values, field.type) for values, field in zip(rows, _ELEMENTS)]
    return pa.RecordBatch.from_arrays([files.column(0).take(file), files.column(1).take(file), *cols], names=["path", "modified_at", *_ELEMENTS.names[1:]])


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of many small files leave together, those of a large file in parts."""
    for batch in batches:
        rows = [[] for _ in _ELEMENTS]
        for i, content in enumerate(batch.column(2)):
            elements = array_elements(content.as_py() or "")
            outcome = "failed" if elements is None else "ok" if elements else "empty"
            for first in range(0, max(1, len(elements or ())), _ELEMENTS_PER_BATCH):
                part = (elements or [None])[first : first + _ELEMENTS_PER_BATCH]
                n = len(part)
                for values, more in zip(rows, ([i] * n, [outcome] * n, range(first, first + n) if elements else [None], part)):
                    values.extend(more)
                if len(rows[0]) >= _ELEMENTS_PER_BATCH:
                    yield _element_rows(batch, rows)
                    rows = [[] for _ in _ELEMENTS]
        if rows[0]:
            yield _element_rows(batch, rows)


def feed_elements(feed: DataFrame) -> DataFrame:
    """Parse each ``.json`` file and explode its array, keeping files that yield nothing.

    Columns: path, modified_at, outcome ('ok', 'empty' or 'failed'), pos (0-based index in
    the array, NULL when the file has no element), json (the element's text as received) and
    element (VARIANT). A file whose content is not one complete JSON array is 'failed'.
    """
    files = spread(json_files(feed)).select("path", "modified_at", "content")
    split = files.mapInArrow(_split_files, "path string, modified_at timestamp_ntz, outcome string, pos bigint, json string")
    return split.withColumn("element", F.try_parse_json("json"))


def feed_folder(path_col: str = "path"):
    """The first path component of a feed file: its day folder."""
    return F.substring_index(F.col(path_col), "/", 1)

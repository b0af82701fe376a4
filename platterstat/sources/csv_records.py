"""CSV files read as numbered records, a large file by several tasks at once.

A record may span lines, as quoted fields can hold line breaks. Whether a line
begins a record depends on all quotes before it, and so does its number. So the
files are read twice. First, each split tells how many quotes it has and how many
records begin in it, both for a start inside and outside of quotes; running sums
over the splits of a file then give every split its place. With that, each split
numbers its own records. Only records that are cut by the end of a split are
shuffled, to be joined.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions below travel to the executors with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONGEST_FIELD = 1 << 31 - 1


@dataclass(frozen=True)
class Split:
    """Where a split of a file stands: records begun before it, and whether it begins within one."""

    before: int
    inside: bool


def _splits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str | None, bool, str]]:
    """Lines in order: path, start of the split, file name, whether a split begins, and the text."""
    last = None
    for batch in batches:
        *places, texts = batch.columns
        # Splits come one after the other, so equal ends mean that a batch lies within one.
        if batch.num_rows and all(place[0].as_py() == place[-1].as_py() for place in places):
            columns = [repeat(place[0].as_py()) for place in places]
        else:
            columns = [place.to_pylist() for place in places]
        for path, start, name, text in zip(*columns, texts.to_pylist()):
            yield path, start, name, (path, start) != last, text
            last = path, start


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[list] = []
    for path, start, name, begins, text in _splits_of(batches):
        if begins:
            found.append([path, start, name, False, 0, 0, text if start == 0 else None])
        split = found[-1]
        split[4 + split[3]] += 1  # lines that begin outside and inside of quotes, if the split begins outside
        split[3] ^= bool(text.count('"') & 1)
    names = ["path", "start", "name", "odd", "outside", "inside", "header"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array([split[i] for split in found], kind) for i, kind in enumerate(kinds)], names)


def place_splits(surveyed: Sequence[tuple]) -> dict[tuple[str, int], Split]:
    """The place of each split from ``path, start, odd, outside, inside`` of all of them."""
    places, last, before, inside = {}, None, 0, False
    for path, start, odd, outside, within in sorted(surveyed):
        if path != last:
            last, before, inside = path, 0, False
        places[path, start] = Split(before, inside)
        before += within if inside else outside
        inside ^= odd
    return places


def _numbered(places: dict[tuple[str, int], Split]):
    """Records with their number; ``part`` is null for a whole one, else the start of its split."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        lines: list[str] = []
        path, start, number, inside, cut = "", 0, 0, False, False

        def close() -> None:
            if lines:
                rows.append((path, number, start if cut or inside else None, "\n".join(lines)))
                lines.clear()

        def flush() -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            batch = pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                               ["path", "line_no", "part", "text"])
            rows.clear()
            return batch

        for new_path, new_start, _, begins, text in _splits_of(batches):
            if begins:
                close()
                path, start = new_path, new_start
                number, inside = places[path, start].before, places[path, start].inside
                cut = inside
            if not inside:
                close()
                number, cut = number + 1, False
            lines.append(text)
            inside ^= bool(text.count('"') & 1)
            if len(rows) >= 10_000:
                yield flush()
        close()
        yield flush()

    return numbered


def parse_record(text: str) -> list[str]:
    """The fields of one record; doubled quotes are one, everything else is kept."""
    if text and '"' not in text and "\r" not in text:
        return text.split(",")  # the common case, several times as fast
    try:
        return next(csv.reader([text]), [])
    except csv.Error:  # a stray quote: the line breaks after it belong to no quoted field
        return text.split(",")


def _fields(names: dict[str, str], headers: dict[str, list[str]], columns: Sequence[str]):
    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_LONGEST_FIELD)
        positions = {path: [header.index(column) if column in header else None for column in columns]
                     for path, header in headers.items()}
        for batch in batches:
            rows = []
            for path, number, text in zip(*(batch.column(name).to_pylist() for name in ("path", "line_no", "text"))):
                text = text.removesuffix("\r")
                if number > 1 and text:
                    found = parse_record(text)
                    rows.append((names[path], number, *(found[i] or None if i is not None and i < len(found) else None
                                                        for i in positions[path])))
            kinds = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                             ["file_name", "line_no", *columns])

    return fields


def read_csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``file_name, line_no`` and ``columns`` as text, one row per record below the header.

    Columns are bound by the names in each file's own header; a missing column, a
    missing field and an empty one are null. ``line_no`` is the record's position
    in its file, the header being 1. A blank line is no record but counts. An
    unclosed quote runs to the end of the file. ``file_name`` is the partition value
    of that name if the folder has one, else the last two parts of the path.
    """
    files = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("_metadata.file_path", "/")
    name = F.col("file_name") if "file_name" in files.columns else F.concat_ws(
        "/", F.element_at(parts, -2), F.element_at(parts, -1))
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                         name.alias("name"), F.col("value").alias("text"))
    # One row per split, so the list is small next to the files.
    splits = lines.mapInArrow(_survey, "path string, start long, name string, odd boolean, outside long, "
                                       "inside long, header string").collect()
    places = place_splits([(row["path"], row["start"], row["odd"], row["outside"], row["inside"]) for row in splits])
    names = {row["path"]: row["name"] for row in splits}
    headers = {row["path"]: parse_record(row["header"].removesuffix("\r")) for row in splits if row["start"] == 0}
    numbered = lines.mapInArrow(_numbered(places), "path string, line_no long, part long, text string")
    records = numbered.where("part IS NULL").select("path", "line_no", "text")
    if any(place.inside for place in places.values()):
        pieces = F.array_sort(F.collect_list(F.struct("part", "text")))
        cut = numbered.where("part IS NOT NULL").groupBy("path", "line_no").agg(pieces.alias("pieces"))
        records = records.unionAll(cut.select("path", "line_no", F.array_join("pieces.text", "\n")))
    schema = ", ".join(["file_name string", "line_no long", *(f"`{column}` string" for column in columns)])
    return records.mapInArrow(_fields(names, headers, columns), schema)

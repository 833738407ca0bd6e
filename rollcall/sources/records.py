"""Reads the records of CSV files in parallel, also where quoted fields hold line breaks.

Spark hands out large files in blocks of lines, but only the text before a block tells whether it
begins inside a quoted field. So a first pass notes how each block ends after either beginning,
and a second one cuts the blocks into records. The few records that cross the border of two blocks
are put together from their pieces.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_Block = tuple[str, int]
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Whole fields, then a quoted one that is still open at the end of the text.
_OPEN_FIELD = re.compile(rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\Z')
_ENDS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()), ("returns", pa.bool_())])
_PIECES = pa.schema([("record", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("first", pa.bool_())])


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, which begins inside one or with a record."""
    if '"' not in line:
        return inside
    return _OPEN_FIELD.match(f'"{line}' if inside else line) is not None


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, Iterator[str]]]:
    rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
    for block, lines in groupby(rows, key=lambda row: row[:2]):
        yield block, (line for _, _, line in lines)


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 5_000):
        columns = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each block ends inside a quoted field if it begins outside or inside one, and
    whether its first line has a carriage return at its end."""

    def ends() -> Iterator[tuple]:
        for block, lines in _blocks(batches):
            outside, inside, returns = False, True, None
            for line in lines:
                returns = line.endswith("\r") if returns is None else returns
                if outside == inside:
                    outside = inside = ends_inside(line, inside)
                else:
                    outside, inside = ends_inside(line, outside), ends_inside(line, inside)
            yield *block, outside, inside, returns

    return _as_batches(ends(), _ENDS)


def _cutter(
    header: list[str], inside: set[_Block], followed: set[_Block], returns: set[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts blocks into records without the headers. Pieces of records that cross a border come with
    their block; ``first`` marks those with which a record begins."""
    names = [name.lower() for name in header]

    def pieces(block: _Block, lines: Iterator[str]) -> Iterator[tuple]:
        text, is_open, first = [], block in inside, block not in inside
        at_header = block[1] == 0
        line_end = "\r" if block[0] in returns else ""
        for line in lines:
            text.append(line)
            is_open = ends_inside(line, is_open)
            if is_open:
                continue
            record = "\n".join(text).removesuffix(line_end)
            if not first:
                yield record, *block, False
            elif record and at_header:
                at_header = False
                found = next(csv.reader(io.StringIO(record, newline="")))
                if [name.lower() for name in found] != names:
                    raise ValueError(f"{block[0]} has the header {found} instead of {header}")
            elif record:
                yield record, None, None, True
            text, first = [], True
        if text:
            crosses = not first or block in followed
            yield "\n".join(text), *(block if crosses else (None, None)), first

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches((piece for block, lines in _blocks(batches) for piece in pieces(block, lines)), _PIECES)

    return cut


def read_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """``(record)``: the unchanged text of every record under ``path``, whose files all begin with
    ``header``. Lines end as the first one of their file does, with or without a carriage return."""
    block = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    lines = spark.read.option("lineSep", "\n").text(path).select(*block, F.make_valid_utf8("value").alias("line"))
    inside, followed, returns = set(), set(), set()
    ends = lines.mapInArrow(_block_ends, "file string, start long, outside boolean, inside boolean, returns boolean").collect()
    for file, blocks in groupby(sorted(ends), key=lambda e: e["file"]):
        before, is_open = None, False
        for b in blocks:
            if before is None and b["returns"]:
                returns.add(file)
            if is_open:
                inside.add((file, b["start"]))
                followed.add((file, before))
            before, is_open = b["start"], b["inside"] if is_open else b["outside"]

    cut, columns = _cutter(header, inside, followed, returns), "record string, file string, start long, first boolean"
    whole = lines.mapInArrow(cut, columns).where("file is null").select("record")
    if not inside:
        return whole
    at_border = F.concat_ws(" ", "start", "file").isin([f"{start} {file}" for file, start in inside | followed])
    crossing = lines.where(at_border).mapInArrow(cut, columns).where("file is not null")
    so_far = Window.partitionBy("file").orderBy("start", "first")
    numbered = crossing.withColumn("number", F.sum(F.col("first").cast("int")).over(so_far))
    parts = F.array_sort(F.collect_list(F.struct("start", "record")))
    return whole.union(numbered.groupBy("file", "number").agg(F.array_join(parts["record"], "\n")).drop("file", "number"))

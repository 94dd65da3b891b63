"""Executor-side functions for reading a CSV file of any size in parallel, even if its fields contain line breaks.

A task that starts mid-file can't know whether it is inside quotes, so parsing follows Ge et al. (SIGMOD 2019):

1. ``survey`` scans each byte range under both initial quote states and collects statistics for each.
2. ``resolve`` processes those statistics in order to find each range's actual state and preceding record count.
3. ``parse`` reads from the first record of one range to that of the next and numbers the records consecutively.

Gzip files aren't splittable, so a single task decompresses the file and processes all of its ranges.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from tallyhouse.sources.csv_grammar import Lines, Records

# Reasons a record can be corrupt, in order of precedence.
CORRUPTION_TYPES = "unclosed_quote", "missing_column", "too_many_fields"
# Several copies of a record must fit in task memory. A larger record fails the job with an error giving its location.
MAX_RECORD_BYTES = 1 << 27
# A gzip file that decompresses to more than this also fails the job. Larger deliveries must be split or uncompressed.
GZIP, MAX_INFLATED_BYTES = ".gz", 1 << 30

# Each array has one entry per initial quote state: unquoted, then quoted.
RANGE_STATS_SCHEMA = "uri string, size long, start long, first array<long>, records array<long>, ends_quoted array<boolean>"
SPLIT_SCHEMA = "uri string, header long, start long, end long, before long"

_LINE_END = re.compile(rb"[\r\n]")
_PEEK_BYTES = 1 << 12
_INFLATED_RANGE_BYTES = 1 << 22


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI."""
    scheme, authority, path, *_ = urlsplit(uri)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(unquote(path))}"
    )


def header_of(uri: str) -> list[str]:
    """Return the column names in a file's first record, or an empty list if it has no records."""
    with _opened(uri) as file:
        return _read_first_record(file, _find_line_start(file, 0, 0))


def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``RANGE_STATS_SCHEMA`` rows from byte ranges (``uri, size, start, end``).

    A line belongs to the range in which it starts.
    """

    def iter_range_stats(uri: str, size: int, start: int, end: int) -> Iterator[dict]:
        if not uri.endswith(GZIP):
            with _opened(uri) as file:
                yield from scan_range(file, uri, size, start, end)
        elif not start:
            with _opened(uri) as file:
                for offset in range(0, size := file.size(), _INFLATED_RANGE_BYTES):
                    yield from scan_range(
                        file,
                        uri,
                        size,
                        offset,
                        min(offset + _INFLATED_RANGE_BYTES, size),
                    )

    def scan_range(
        file: pa.NativeFile, uri: str, size: int, start: int, end: int
    ) -> Iterator[dict]:
        line_start = _find_line_start(file, start, end)
        if start and line_start >= end:
            return
        lines = Lines(
            _read_byte_range(
                file,
                uri,
                line_start,
                _find_line_start(file, end, min(size, end + MAX_RECORD_BYTES)),
            )
        )
        states = [lines.states(starts_quoted) for starts_quoted in (False, True)]
        starts = [lines.records(quoted)[0] + line_start for quoted in states]
        stats = {
            "first": [int(offsets[0]) if len(offsets) else -1 for offsets in starts],
            "records": list(map(len, starts)),
        }
        yield {
            "uri": uri,
            "size": size,
            "start": start,
            **stats,
            "ends_quoted": [bool(quoted[-1]) for quoted in states],
        }

    return _to_record_batch(
        row for byte_range in _rows(batches) for row in iter_range_stats(**byte_range)
    )


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``RANGE_STATS_SCHEMA`` rows to record-aligned splits (``SPLIT_SCHEMA``).

    The input must contain all range statistics for each file. ``before`` is the number of records preceding a split.
    """

    def build_splits(uri: str, range_stats: Iterable[dict]) -> list[dict]:
        splits, is_quoted, n_before = [], False, 0
        for stats in range_stats:
            if count := stats["records"][is_quoted]:
                start = header_pos = stats["first"][is_quoted]
                if splits:
                    splits[-1]["end"], header_pos = start, splits[0]["start"]
                splits.append(
                    {
                        "uri": uri,
                        "header": header_pos,
                        "start": start,
                        "end": stats["size"],
                        "before": n_before,
                    }
                )
            is_quoted = stats["ends_quoted"][is_quoted]
            n_before = n_before + count
        return splits

    stats_by_file = groupby(
        sorted(_rows(batches), key=itemgetter("uri", "start")), itemgetter("uri")
    )
    return _to_record_batch(
        split
        for uri, range_stats in stats_by_file
        for split in build_splits(uri, range_stats)
    )


def parse(
    required: Sequence[str], optional: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse splits (``SPLIT_SCHEMA``) into rows of ``uri, record_no, damage, raw_text, fields``.

    A corrupt record keeps its raw text, and all of its fields are null.
    """
    for uri, file, split in _iter_splits_with_files(_rows(batches)):
        records = Records(_read_byte_range(file, uri, split["start"], split["end"]))
        header = (
            _read_first_record(file, split["header"])
            if split["before"]
            else records.fields(0)
        )
        record_numbers = split["before"] + np.arange(len(records))
        is_unclosed = (record_numbers == record_numbers[-1]) & records.ends_open
        lacks_column = np.full(len(records), not set(required) <= set(header))
        error_codes = np.select(
            [is_unclosed, lacks_column, records.widths > len(header)],
            range(len(CORRUPTION_TYPES)),
            -1,
        )
        is_valid, nulls = error_codes < 0, pa.nulls(len(records), pa.string())
        raw_texts = pa.array(map(records.text, np.flatnonzero(~is_valid)), pa.string())
        names = [*required, *optional]
        fields = [
            records.column(header.index(name), is_valid) if name in header else nulls
            for name in names
        ]
        columns = {
            "uri": pa.repeat(uri, len(records)),
            "record_no": np.maximum(record_numbers, 1),
            "damage": pa.array(CORRUPTION_TYPES).take(
                pa.array(error_codes, mask=is_valid)
            ),
            "raw_text": pc.replace_with_mask(nulls, pa.array(~is_valid), raw_texts),
            "fields": pa.StructArray.from_arrays(fields, names),
        }
        # Skip the header, unless it has an unclosed quote and must be reported as a corrupt record.
        yield pa.record_batch(columns).slice(
            int(record_numbers[0] == 0 and not is_unclosed[0])
        )


def _iter_splits_with_files(
    splits: Iterable[dict],
) -> Iterator[tuple[str, pa.NativeFile, dict]]:
    for uri, file_splits in groupby(
        sorted(splits, key=itemgetter("uri", "start")), itemgetter("uri")
    ):
        with _opened(uri) as file:
            yield from ((uri, file, split) for split in file_splits)


def _opened(uri: str) -> pa.NativeFile:
    fs, path = resolve_file_system(uri)
    if not uri.endswith(GZIP):
        return fs.open_input_file(path)
    decompressed = bytearray()
    with fs.open_input_stream(path, "gzip") as stream:
        while chunk := stream.read(_INFLATED_RANGE_BYTES):
            decompressed += chunk
            if len(decompressed) > MAX_INFLATED_BYTES:
                raise ValueError(
                    f"{uri} inflates to over {MAX_INFLATED_BYTES} bytes; send it in parts or uncompressed"
                )
    return pa.BufferReader(decompressed)


def _read_byte_range(file: pa.NativeFile, uri: str, start: int, end: int) -> bytes:
    if end - start > MAX_RECORD_BYTES:
        raise ValueError(
            f"{uri} has a record of about {MAX_RECORD_BYTES} bytes or more after byte {start}"
        )
    return file.read_at(end - start, start)


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the first line start at or after ``position``, or ``limit`` if none is found. A leading BOM is skipped."""
    if not position:
        return len(BOM_UTF8) * (file.read_at(len(BOM_UTF8), 0) == BOM_UTF8)
    for offset in range(position - 1, limit, _PEEK_BYTES):
        if match := _LINE_END.search(file.read_at(_PEEK_BYTES, offset)):
            return offset + match.end()
    return limit


def _read_first_record(file: pa.NativeFile, start: int) -> list[str]:
    read_size = _PEEK_BYTES
    max_size = min(file.size() - start, MAX_RECORD_BYTES)
    while (
        len(records := Records(file.read_at(read_size, start))) < 2
        and read_size < max_size
    ):
        read_size *= 2
    return records.fields(0) if len(records) else []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batch(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    if row_list := list(rows):
        yield pa.RecordBatch.from_pylist(row_list)

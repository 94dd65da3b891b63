"""Vectorized parsing of the feed CSV grammar over a block of bytes.

Commas separate fields, and LF, CRLF or CR ends a record. Blank lines are skipped. A field that starts with a quote is
quoted up to the next quote that isn't doubled, and any text after that is appended. All other quotes, and backslashes,
are literal characters.

As a result, only an odd-length run of quotes can change the quote state. After a comma or line ending it toggles the
state; anywhere else it resets the state to unquoted. The state at each byte can therefore be computed as a cumulative
sum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _LF, _CR, _SPACE, _TAB = b'",\n\r \t'


class Lines:
    """Index of the line endings and quotes in a block that starts at a line boundary, possibly inside quotes."""

    def __init__(self, content: bytes):
        self.data = data = np.frombuffer(content, np.uint8)
        self.line_ends = np.flatnonzero((data == _LF) | (data == _CR))
        self.quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(self.quotes, prepend=-2) > 1)
        self.runs, self.run_lengths = self.quotes[run_starts], np.diff(
            run_starts, append=len(self.quotes)
        )
        self.may_open = (self.runs == 0) | np.isin(
            data[self.runs - 1], (_COMMA, _LF, _CR)
        )
        self._blanks = np.flatnonzero((data == _SPACE) | (data == _TAB))

    def states(self, starts_quoted: bool) -> np.ndarray:
        """Return the quote state (True if quoted) before each run of quotes, followed by the final state."""
        is_odd = self.run_lengths % 2 == 1
        toggles = np.cumsum(np.append(starts_quoted, is_odd & self.may_open))
        return (
            toggles
            - np.maximum.accumulate(toggles * np.append(False, is_odd & ~self.may_open))
        ) % 2 == 1

    def unquoted(self, positions: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Filter the sorted ``positions`` to those outside quotes."""
        return positions[~states[np.searchsorted(self.runs, positions)]]

    def records(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the records that start in this block."""
        ends = np.append(self.unquoted(self.line_ends, states), len(self.data))
        starts = np.append(0, ends[:-1] + 1)
        is_record = ends - starts > np.searchsorted(
            self._blanks, ends
        ) - np.searchsorted(self._blanks, starts)
        is_record[0] &= not states[0]
        return starts[is_record], ends[is_record]


class Records:
    """A block of complete records, split into fields. Invalid UTF-8 is replaced with U+FFFD.

    ``widths`` holds each record's field count, and ``ends_open`` is True if the last record has an unclosed quote.
    """

    def __init__(self, content: bytes):
        self._content = (
            content if content.isascii() else content.decode(errors="replace").encode()
        )
        lines = Lines(self._content)
        states = lines.states(starts_quoted=False)
        self._starts, self._ends = lines.records(states)
        is_separator = lines.data == _COMMA
        is_separator[lines.line_ends] = True
        field_ends = np.append(
            lines.unquoted(np.flatnonzero(is_separator), states), len(lines.data)
        )
        self._first_fields = np.searchsorted(field_ends, self._starts)
        self.widths = np.searchsorted(field_ends, self._ends) + 1 - self._first_fields
        self.ends_open = bool(states[-1])

        # Dropping separators and opening, closing and escape quotes leaves a contiguous buffer of field values.
        lengths = lines.run_lengths
        n_dropped = lengths - np.select(
            [states[:-1], lines.may_open], [lengths // 2, (lengths - 1) // 2], lengths
        )
        is_text = np.ones(len(lines.data) + 1, bool)
        is_text[field_ends] = is_text[
            lines.quotes[lines.quotes < np.repeat(lines.runs + n_dropped, lengths)]
        ] = False
        n_dropped_before = np.append(0, np.cumsum(n_dropped))[
            np.searchsorted(lines.runs, field_ends)
        ]
        self._offsets = np.append(
            0, field_ends - np.arange(len(field_ends)) - n_dropped_before
        ).astype(np.int32)
        buffers = pa.py_buffer(self._offsets), pa.py_buffer(lines.data[is_text[:-1]])
        self._values = pa.StringArray.from_buffers(len(field_ends), *buffers)

    def __len__(self) -> int:
        return len(self.widths)

    def column(self, place: int, row_mask: np.ndarray) -> pa.Array:
        """Return each record's field at index ``place``, or null if it is empty, missing or ``row_mask`` is False."""
        has_value = row_mask & (place < self.widths)
        field_indices = np.where(has_value, self._first_fields + place, 0)
        has_value &= self._offsets[field_indices + 1] > self._offsets[field_indices]
        return self._values.take(pa.array(field_indices, mask=~has_value))

    def fields(self, record: int) -> list[str]:
        """Return all field values of one record."""
        return self._values.slice(
            self._first_fields[record], self.widths[record]
        ).to_pylist()

    def text(self, record: int) -> str:
        """Return the raw text of one record, without its line ending."""
        return self._content[self._starts[record] : self._ends[record]].decode()

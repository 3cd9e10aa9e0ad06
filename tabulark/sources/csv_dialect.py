"""Vectorized parsing of a chunk of CSV lines, given whether the chunk starts inside a quoted field.

A quote opens a quoted field only at the start of a field and is literal elsewhere; inside one, quotes are escaped by
doubling. An even-length run of quotes therefore never changes the quote state. An odd-length run after a comma or line
feed toggles it, and any other odd-length run resets it to unquoted. This allows the state to be computed with a prefix
scan, both within and across tasks.
"""

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'


def compute_quote_states(
    resets: np.ndarray, toggles: np.ndarray, initial_state: bool = False
) -> np.ndarray:
    """Return whether the parser is in quotes after each step. A step may reset the state to unquoted, then toggle it."""
    toggle_counts = initial_state + np.cumsum(toggles)
    return (
        toggle_counts
        - np.maximum.accumulate(np.where(resets, toggle_counts - toggles, 0))
    ) % 2 == 1


class LineBuffer:
    """A buffer of CSV lines that tracks quote state. The text must end with a line feed."""

    def __init__(self, text: bytes, starts_in_quotes: bool = False):
        self.data = np.frombuffer(text, np.uint8)
        self.quotes = np.flatnonzero(self.data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(self.quotes, prepend=-2) > 1)
        self.runs, self.run_lengths = self.quotes[run_starts], np.diff(
            run_starts, append=len(self.quotes)
        )
        # At offset 0, the index wraps around to the trailing line feed, which acts as the preceding separator.
        self.may_open = _is_separator(self.data[self.runs - 1])
        is_odd = self.run_lengths % 2 == 1
        quote_states = compute_quote_states(
            is_odd & ~self.may_open, is_odd & self.may_open, starts_in_quotes
        )
        self.is_inside = np.concatenate([[starts_in_quotes], quote_states])

    @property
    def ends_inside(self) -> bool:
        return bool(self.is_inside[-1])

    def record_ends(self) -> np.ndarray:
        """Return the exclusive end offset of each record, skipping blank lines between records."""
        line_feeds = self._outside(np.flatnonzero(self.data == _LINE_FEED))
        return line_feeds[~self._is_blank(line_feeds)] + 1

    def fields(self) -> pa.LargeListArray:
        """Parse complete records into lists of binary fields with quoting removed. Unquoted empty fields are null."""
        separators = self._outside(np.flatnonzero(_is_separator(self.data)))
        starts = np.concatenate([[0], separators + 1])
        is_line_end = self.data[separators] == _LINE_FEED
        ends = separators - (is_line_end & (self.data[separators - 1] == _RETURN))
        is_content = np.ones(len(self.data), bool)
        is_content[separators] = is_content[ends] = is_content[
            markup_quotes := self._markup_quotes()
        ] = False
        lengths = (
            ends
            - starts[:-1]
            - np.bincount(
                np.searchsorted(separators, markup_quotes), minlength=len(separators)
            )
        )

        is_field = np.ones(len(separators), bool)
        is_field[is_line_end] = ~self._is_blank(separators[is_line_end])
        validity_bitmap = np.packbits((ends > starts[:-1])[is_field], bitorder="little")
        buffers = (
            validity_bitmap,
            np.concatenate([[0], np.cumsum(lengths[is_field])]),
            self.data[is_content],
        )
        values = pa.Array.from_buffers(
            pa.large_binary(), is_field.sum(), list(map(pa.py_buffer, buffers))
        )
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.flatnonzero(is_line_end[is_field]) + 1]), values
        )

    def _outside(self, positions: np.ndarray) -> np.ndarray:
        return positions[~self.is_inside[np.searchsorted(self.runs, positions)]]

    def _is_blank(self, line_feeds: np.ndarray) -> np.ndarray:
        return (
            self.data[line_feeds - 1 - (self.data[line_feeds - 1] == _RETURN)]
            == _LINE_FEED
        )

    def _markup_quotes(self) -> np.ndarray:
        """Return the offsets of quotes that open or close a field or escape another quote."""
        was_inside = self.is_inside[:-1]
        n_literal_quotes = np.where(
            was_inside | self.may_open,
            (self.run_lengths - ~was_inside) // 2,
            self.run_lengths,
        )
        return self.quotes[
            self.quotes >= np.repeat(self.runs + n_literal_quotes, self.run_lengths)
        ]


def _is_separator(data: np.ndarray) -> np.ndarray:
    return (data == _COMMA) | (data == _LINE_FEED)

"""Edit distance thresholds for matching lines, and the segment widths derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, ceil, greatest, least, lit, log

# Longer segments cost more to hash without being more selective.
_MAX_WIDTH = 32

# Lengths are bucketed into classes about 10% apart. The offset keeps the smallest classes a few characters wide.
_CLASS_RATIO = 1.1
_LENGTH_OFFSET = 20


@dataclass(frozen=True)
class EditBound:
    """An edit distance threshold: the greater of ``max_edits`` and ``percent`` of the longer length, rounded down.

    A few edits can completely change a very short line, so ``max_edits`` is capped at one edit per
    ``chars_per_edit`` characters. The bound is non-decreasing in length and has no upper limit.
    """

    percent: int = 5
    max_edits: int = 2
    chars_per_edit: int = 6

    def __post_init__(self) -> None:
        if (
            self.percent not in range(50)
            or self.max_edits < 0
            or self.chars_per_edit < 2
        ):
            raise ValueError(
                "percent must lie between 0 and 49, max_edits be at least 0 and chars_per_edit at least 2"
            )

    def edits(self, max_length: Column) -> Column:
        short_line_edits = least(
            int_div(max_length, self.chars_per_edit), lit(self.max_edits)
        )
        return greatest(
            short_line_edits, int_div(max_length.cast("bigint") * self.percent, 100)
        )

    def edits_of(self, max_length: np.ndarray) -> np.ndarray:
        """NumPy equivalent of ``edits``, for use inside a task."""
        return np.maximum(
            np.minimum(max_length // self.chars_per_edit, self.max_edits),
            max_length * self.percent // 100,
        )

    def reach(self, length: Column) -> Column:
        """Return an upper bound on the length of any line that can match a line of this length."""
        return greatest(
            length + self.max_edits,
            int_div(length.cast("bigint") * 100, 100 - self.percent),
        )

    def width(self, length: Column, n_parts: int = 1) -> Column:
        """Return a segment width at which a line fits ``n_parts * (edits + 1)`` segments.

        The width is non-decreasing in length, so a line's possible matches have only one or two distinct widths.
        """
        length = length.cast("bigint")
        per_edit = self.chars_per_edit
        short_width = greatest(
            int_div(length, self.max_edits + 1),
            int_div(length * per_edit, length + per_edit),
        )
        full_width = least(
            short_width,
            int_div(length * 100, length * self.percent + 100),
            lit(_MAX_WIDTH),
        )
        return greatest(int_div(full_width, n_parts), lit(1))

    def zone(self, start: Column, length_class_id: Column) -> Column:
        """Bucket a start position into zones about four times as wide as the edit bound of its length class."""
        edits = greatest(
            F.pow(_CLASS_RATIO, length_class_id) * (self.percent / 100),
            lit(self.max_edits + 1),
        )
        return int_div(greatest(start, lit(0)), ceil(4 * edits))


def length_class(length: Column) -> Column:
    return (log(length + _LENGTH_OFFSET) / math.log(_CLASS_RATIO)).cast("int")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor)).cast("int")

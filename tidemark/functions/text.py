"""String comparisons with ASCII-only case folding.

Spark's ``upper`` follows Unicode and turns "ß" into "SS", which would cause false matches on codes.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_upper(text: Column | str) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_any(
    text: Column, substrings: Iterable[str], ignore_case: bool = True
) -> Column:
    """Check whether ``text`` contains any of the substrings, ignoring word boundaries. False for null text."""
    pattern = ("(?i)" if ignore_case else "") + "|".join(map(re.escape, substrings))
    return text.isNotNull() & text.rlike(pattern)

"""Text columns of corpus files: decoding, line counts and header markers.

Files are read as UTF-8 with invalid bytes dropped and CRLF / lone CR read as LF.
Valid UTF-8 (nearly every file) is decoded natively in the JVM; only rows that
fail ``is_valid_utf8`` are sent, in Arrow batches, through a small pandas UDF,
because Spark's own decoders either fail or substitute U+FFFD where invalid
bytes must disappear.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters at which str.splitlines() breaks, besides CR (already turned into LF):
# LF, vertical tab, form feed, the three information separators U+001C-U+001E,
# next line U+0085, line separator U+2028 and paragraph separator U+2029.
LINE_BREAKS_CLASS = r"[\n\x0B\x0C\x1C-\x1E\x{85}\x{2028}\x{2029}]"

# Phrases that mark a generated file when found, lower-cased, in its first ten lines.
GENERATED_MARKERS = ("auto-generated", "autogenerated", "do not edit", "do not modify")
HEADER_LINES = 10


@pandas_udf(StringType())
def _decode_dropping_invalid(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))


def decode_text(content: Column) -> Column:
    """UTF-8 text of a binary column with invalid bytes dropped and line ends as LF."""
    is_valid = F.call_function("is_valid_utf8", content)
    raw = F.when(content.isNull(), F.lit(None).cast("string")).when(
        is_valid, content.cast("string")
    ).otherwise(_decode_dropping_invalid(F.when(~is_valid, content)))
    crlf = F.replace(raw, F.lit("\r\n"), F.lit("\n"))
    return F.replace(crlf, F.lit("\r"), F.lit("\n"))


def text_or_null(binary: Column) -> Column:
    """Binary as UTF-8 text; null when null or not valid UTF-8."""
    return F.when(F.call_function("is_valid_utf8", binary), binary.cast("string"))


def lenient_text(binary: Column) -> Column:
    """Binary as UTF-8 text with invalid bytes replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", binary).cast("string")


def lf_line_count(text: Column) -> Column:
    """LF count plus one for a non-empty last line without LF; -1 for unreadable (null) text."""
    lfs = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return F.coalesce((lfs + tail).cast("int"), F.lit(-1))


def splitlines_count(text: Column) -> Column:
    """Number of lines as str.splitlines() counts them (a final break adds no line)."""
    breaks = F.length(text) - F.length(F.regexp_replace(text, LINE_BREAKS_CLASS, ""))
    tail = F.when(
        (F.length(text) > 0) & ~F.substring(text, -1, 1).rlike(LINE_BREAKS_CLASS), 1
    ).otherwise(0)
    return (breaks + tail).cast("int")


def header_has_marker(text: Column) -> Column:
    """True when the first ten lines, lower-cased, hold a generated-file marker."""
    header = F.lower(F.substring_index(text, "\n", HEADER_LINES))
    hit = F.lit(False)
    for marker in GENERATED_MARKERS:
        hit = hit | header.contains(marker)
    return F.coalesce(hit, F.lit(False))

"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.sql_text import Sql, literal
from marketlens.schema import ZIP_WIDTH

UNKNOWN = "unknown"

# Code points with the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip(text: Sql) -> Sql:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def pad_zip(prefix: Sql) -> Sql:
    """Left-pad a zip prefix with zeros to ``ZIP_WIDTH``, without truncating longer values."""
    return f"lpad({prefix}, greatest(length({prefix}), {ZIP_WIDTH}), '0')"


def coalesce_unknown(*columns: Column | str) -> Column:
    """Return the first non-null value, defaulting to ``unknown``."""
    return F.coalesce(*columns, F.lit(UNKNOWN))

"""Column expressions used by the operators; all run inside the JVM."""

from fareline.functions.casts import cast_as, lenient_double, lenient_int, wallclock_timestamp
from fareline.functions.scale import clamp_scale, grid_bin
from fareline.functions.text import (
    csv_quote, join_fields, split_fields, utf8_text,
)
from fareline.functions.time import epoch_seconds, whole_second_minutes

__all__ = [
    "cast_as", "lenient_double", "lenient_int", "wallclock_timestamp",
    "clamp_scale", "grid_bin", "csv_quote", "join_fields", "split_fields",
    "utf8_text", "epoch_seconds", "whole_second_minutes",
]

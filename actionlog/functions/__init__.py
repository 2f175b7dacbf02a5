"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from actionlog.functions.text import (
    integer,
    field,
    field_count,
    hour_text,
    is_valid_hour,
    java_split,
    java_trim,
    strip_bom,
    symbol_count,
    utf16_length,
)

__all__ = [
    "integer",
    "field",
    "field_count",
    "hour_text",
    "is_valid_hour",
    "java_split",
    "java_trim",
    "strip_bom",
    "symbol_count",
    "utf16_length",
]

"""Column expressions shared by the sources and operators. All run inside the JVM."""

from eventlens.functions.numbers import strict_decimal, strict_long
from eventlens.functions.text import (
    clock_hms,
    control_trim,
    reading_text,
    space_tokens,
)

__all__ = [
    "clock_hms",
    "control_trim",
    "reading_text",
    "space_tokens",
    "strict_decimal",
    "strict_long",
]

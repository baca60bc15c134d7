"""Column expressions used by the operators; all of them stay inside the JVM."""

from wordpairs.functions.score import attracts, llr, rounded_score
from wordpairs.functions.text import (
    decade_of,
    has_three_fields,
    space_words,
    strict_int,
    strict_long,
    strip_control,
    tab_fields,
)

__all__ = [
    "attracts",
    "decade_of",
    "has_three_fields",
    "llr",
    "rounded_score",
    "space_words",
    "strict_int",
    "strict_long",
    "strip_control",
    "tab_fields",
]

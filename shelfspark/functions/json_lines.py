"""What counts as a JSON line: exactly one complete JSON object, with nothing after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON text; a line that breaks it gives NULLs instead of failing the job.
READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    return F.trim(F.translate(line, "\t\n\x0b\f\r", "     ")) == ""


def is_json_object(line: Column) -> Column:
    """True for a line that is one JSON object, whatever its keys; NULL counts as no object.

    Spark's JSON functions ignore text after a complete value, so the line is parsed as the first
    of two array elements: trailing text or a second value breaks the array or lengthens it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>", READ_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & F.ltrim(F.translate(line, "\t\n\r", "   ")).startswith("{"), F.lit(False))

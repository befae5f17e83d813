"""Text normalisation helpers."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode White_Space at either end of a text.
_EDGE_SPACE = "(?U)^\\s+|\\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space (spaces, tabs, line breaks, no-break spaces) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalise_title(text: str | None) -> str | None:
    """NFC, white space stripped at both ends, full case folding."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().casefold()


@pandas_udf(StringType())
def normalised_title(s: pd.Series) -> pd.Series:
    """Arrow-batched form of ``normalise_title`` (Spark has no NFC function)."""
    return s.map(normalise_title, na_action="ignore")

"""Place-name normalisation.

Names arrive in varying case, with stray blanks and with accents either
composed or decomposed.  Spark SQL has no Unicode normalisation function, so
this one step runs as a vectorised pandas UDF (Arrow batches); everything
around it stays in Spark expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(name: str | None) -> str | None:
    """NFC, case-folded, trimmed, inner white space collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@pandas_udf(StringType())
def _normalize(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalize_name(name: Column | str) -> Column:
    """Comparable form of a name: ``normalize_text`` applied on the executors."""
    return _normalize(F.col(name) if isinstance(name, str) else name)


def strip_state_suffix(name: Column | str) -> Column:
    """A landed municipality name without the text from its last ' - ' onward."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, r"(?s)^(.*) - .*$", "$1")

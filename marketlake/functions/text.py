"""Review text normalisation and word splitting.

Spark has no Unicode normalisation function, so NFC runs as a vectorised pandas
UDF over Arrow batches; lower-casing and word extraction stay in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marketlake.functions.common import as_col

# A word is a maximal run of Unicode letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


@pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of the text."""
    return _nfc(as_col(c))


@pandas_udf(StringType())
def _nfd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")


def plain_name(c: Column | str) -> Column:
    """A name without accents, case and surplus white space; NULL if nothing is left."""
    plain = F.lower(F.regexp_replace(_nfd(as_col(c)), r"\p{M}+", ""))
    return F.nullif(F.trim(F.regexp_replace(plain, r"(?U)\s+", " ")), F.lit(""))


def normalized_text(c: Column | str) -> Column:
    """NFC, then full Unicode lower-casing: case and composition stop mattering."""
    return F.lower(nfc(c))


def words(c: Column | str) -> Column:
    """Array of the words of a normalised text, in order, repeats kept."""
    return F.regexp_extract_all(normalized_text(c), F.lit(WORD), 0)

"""Name normalization for case- and accent-insensitive matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column | str) -> Column:
    """Normalize a name by trimming spaces, removing nonspacing marks and lowercasing.

    Spark has no Unicode decomposition, and its accent-insensitive collations also equate distinct letters, such as
    ``ø`` and ``o``. This runs as a pandas UDF, so deduplicate the names first.
    """

    def normalize(text: str) -> str:
        if not text.isascii():
            text = "".join(
                char
                for char in unicodedata.normalize("NFD", text)
                if unicodedata.category(char) != "Mn"
            )
        return text.lower()

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return normalize_udf(F.trim(name))

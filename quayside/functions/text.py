"""Unicode normalization of identifiers and names.

Spark has no Unicode normalization or full case folding built in, so these two
are vectorized pandas UDFs. Callers apply them to distinct values only, after an
aggregation, so the Python work is proportional to the number of distinct
spellings rather than to the number of rows.

The functions are built inside factory functions so that they are shipped to
executors by value and do not require this package to be installed there.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# General categories removed from identifiers: space separators, controls, format characters.
INVISIBLE_CATEGORIES = ("Zs", "Cc", "Cf")


def _folds():
    drop = INVISIBLE_CATEGORIES

    def name(s: str) -> str:
        """NFC form, trimmed, inner white-space runs made one space, full case folding."""
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()

    def identifier(s: str) -> str:
        """Drop space separators, control and format characters, then apply full case folding."""
        return "".join(ch for ch in s if unicodedata.category(ch) not in drop).casefold()

    return name, identifier


fold_name, fold_identifier = _folds()


def _udf(fold):
    def folded(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return F.pandas_udf(folded, T.StringType())


def folded_name(c: Column) -> Column:
    """Column form of :func:`fold_name`."""
    return _udf(fold_name)(c)


def folded_identifier(c: Column) -> Column:
    """Column form of :func:`fold_identifier`."""
    return _udf(fold_identifier)(c)

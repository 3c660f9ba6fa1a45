"""One spelling for a sensor id that clients write in several ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks get this module's functions with their code, so workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def repaired_key(key: str | None) -> str | None:
    """The key trimmed, in lower case, with ASCII digits, in composed form (NFC).

    Inner white space, accents and suffixes stay. Repairing a repaired key
    changes nothing. A key of white space only becomes empty.
    """
    if key is None:
        return None
    # A capital sigma has two small forms, by its place in the word; one is kept.
    text = unicodedata.normalize("NFC", key).strip(WHITE_SPACE).lower().replace("\u03c2", "\u03c3")
    text = "".join(str(unicodedata.decimal(c)) if c.isdecimal() else c for c in text)
    return unicodedata.normalize("NFC", text)


def repaired_keys(keys: Column) -> Column:
    """``repaired_key`` over a column; Spark has no built-in for composed form or digits of other scripts.

    Keys repeat in a batch, so each different one is repaired once.
    """

    def repair(batch: pd.Series) -> pd.Series:
        return batch.map({key: repaired_key(key) for key in batch.dropna().unique()})

    return F.pandas_udf(repair, "string")(keys)

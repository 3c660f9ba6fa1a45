"""JSON text whose objects hold each key once."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks get this module's functions with their code, so workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A string followed by a colon, without its quotes: an object's key.
KEY = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"\s*+:'


class Number(str):
    """A number as it is spelt, whatever its size."""


def with_last_values(text: str) -> str:
    """The document with each repeated key, at any depth, at its first place with its last value."""

    def write(value) -> str:
        if isinstance(value, Number):
            return value
        if isinstance(value, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{write(v)}" for k, v in value.items()) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(write, value)) + "]"
        return json.dumps(value)

    return write(json.loads(text, parse_int=Number, parse_float=Number))


def keys_once(text: Column) -> Column:
    """JSON documents with each object's repeated keys reduced to the last value, others as they are.

    Only texts in which a key occurs twice, or in which escapes could hide
    that, leave the JVM.
    """
    keys = F.regexp_extract_all(text, F.lit(KEY), 1)
    suspect = (F.size(keys) > F.size(F.array_distinct(keys))) | F.contains(text, F.lit("\\u"))

    def rebuild_all(batch: pd.Series) -> pd.Series:
        return batch.map(with_last_values, na_action="ignore")

    rebuild = F.pandas_udf(rebuild_all, "string")
    return F.coalesce(rebuild(F.when(suspect, text)), text)

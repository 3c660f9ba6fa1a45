"""Rows found for some documents, brought back to all of them.

A document is known by its id and a hash of its text together, so repeated
rows get the same answer, rows that share an id but not a text keep apart, and
a null id is an id like any other. Thousands of copies of one text spread by
their ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID, TEXT, TEXT_KEY = "id", "text", "text_key"


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, the text and the text's hash, under fixed names, whatever else the table holds."""
    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").alias(ID), text.alias(TEXT), F.xxhash64(text).alias(TEXT_KEY))


def attach(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` with the columns of ``found`` beside it, null where nothing was found.

    ``found`` has at most one row for each (id, text_key). Its other columns
    must have names that ``docs`` lacks (see ``free_name``).
    """
    id_name, key_name = free_name(docs, "found_id"), free_name(docs, "found_key")
    found = found.withColumnsRenamed({ID: id_name, TEXT_KEY: key_name})
    same = F.col(f"`{id_col}`").eqNullSafe(F.col(id_name)) & (F.xxhash64(F.col(f"`{text_col}`")) == F.col(key_name))
    return docs.join(found, same, "left").drop(id_name, key_name)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def schema_with(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The schema of ``docs`` with one column more."""
    return T.StructType([*docs.schema.fields, T.StructField(name, kind)])

"""Column expressions that read a message's JSON as the ingest job's contract does.

A message is valid when its bytes are UTF-8 text of exactly one JSON object
(no trailing text, no NaN) holding the seven reading keys in exact case, with
``sensor_id`` a non-empty string and ``timestamp`` a string. Parsing goes
through Spark's VARIANT type: one parse per message, after which every field
lookup is a cheap binary navigation that keeps whole-stage codegen.

Spark's JSON parsers accept text that a strict parser rejects, so the checks
are built up here:

* ``try_parse_json`` ignores text after the first document. Parsing the text
  wrapped as ``[text]`` and requiring one element rejects any trailing text
  except text starting with ``]``; for those (rare) messages the text is also
  parsed wrapped as ``{"x":text}``, which fails on that ``]``.
* A key that is absent yields SQL NULL from ``try_variant_get``; a JSON null
  yields a variant null, whose type name is ``VOID``.
* Integers parse to an integral type, numbers written with a point to a
  DECIMAL (``40.0`` becomes ``DECIMAL(2,0)``), and exponent forms to DOUBLE,
  which is what rendering the stored text needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolog.schemas import FIELDS

INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
JSON_WHITESPACE = " \t\n\r"


def message_text(value: Column) -> Column:
    """The message bytes as text, or null when they are null or not UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def document_array(text: Column) -> Column:
    """The text parsed as the element list of a JSON array."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.try_parse_json(wrapped).try_cast("array<variant>")


def closes_early(text: Column) -> Column:
    """True when a ``]`` may end the text's first document early.

    Only then can ``[text]`` parse as one element with text left over; the
    text is parsed once more, wrapped as an object member, to rule that out.
    """
    wrapped = F.concat(F.lit('{"x":'), text, F.lit("}"))
    return F.contains(text, F.lit("]")) & F.try_parse_json(wrapped).isNull()


def single_document(text: Column, elements: Column) -> Column:
    """The text's only JSON document as a VARIANT; null unless exactly one.

    ``elements`` is ``document_array(text)``, computed once by the caller.
    """
    return F.when((F.size(elements) == 1) & ~closes_early(text), elements.getItem(0))


def is_object_text(text: Column) -> Column:
    """For text already known to be one JSON document: true if it is an object."""
    return F.startswith(F.ltrim(text, F.lit(JSON_WHITESPACE)), F.lit("{"))


def field(doc: Column, name: str) -> Column:
    """A top-level key of the document as a VARIANT; SQL null if absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, ..."""
    return F.schema_of_variant(value)


def is_number(kind_name: Column) -> Column:
    return (
        kind_name.isin(*INTEGRAL_TYPES)
        | kind_name.startswith("DECIMAL")
        | kind_name.isin("DOUBLE", "FLOAT")
    )


def as_double(value: Column, kind_name: Column) -> Column:
    """The JSON number as DOUBLE; null for null, booleans, text and nesting."""
    return F.when(is_number(kind_name), value.try_cast("double"))


def as_string(value: Column, kind_name: Column) -> Column:
    """The JSON string's text; null for anything that is not a string."""
    return F.when(kind_name == "STRING", value.cast("string"))


def stored_text(value: Column, kind_name: Column) -> Column:
    """The text a value is stored as in a cell, as Python's ``str()`` renders it.

    Integers keep their digits, other numbers print as the shortest decimal
    that reads back to the same double with a digit after the point, null is
    ``None``, booleans ``True``/``False``, strings verbatim, and arrays or
    objects as compact JSON.
    """
    return (
        F.when(kind_name.isin(*INTEGRAL_TYPES), value.cast("string"))
        .when(is_number(kind_name), value.try_cast("double").cast("string"))
        .when(kind_name == "VOID", F.lit("None"))
        .when(kind_name == "BOOLEAN", F.when(value.cast("boolean"), "True").otherwise("False"))
        .when(kind_name == "STRING", value.cast("string"))
        .otherwise(F.to_json(value))
    )

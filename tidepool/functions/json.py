"""Schema-on-read access to the JSON text columns (event properties, metadata).

Text is parsed once into a VARIANT with ``try_parse_json``.  Spark's parser accepts a
complete value followed by trailing text (``{"a":1} x``), so the text is parsed as the
first item of a list whose second item is the text's own digest: only where that digest
is found in second place was the text exactly one value.  Keys are matched
case-sensitively; a missing key and a JSON null both read as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_list(text: Column) -> tuple[Column, Column]:
    """The VARIANT list of the text and its digest, and whether the text was one JSON value."""
    digest = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return pair, F.coalesce(F.try_variant_get(pair, "$[1]", "string") == digest, F.lit(False))


def is_json_text(c: Column | str) -> Column:
    """True when the text is exactly one JSON value; NULL text gives NULL."""
    text = _as_column(c)
    return F.when(text.isNotNull(), _in_list(text)[1])


def json_value(c: Column | str) -> Column:
    """VARIANT of a JSON text column; NULL when the text is NULL or malformed.

    Bind the result to a column (``withColumn``) before extracting several
    fields, so the text is parsed once per row.
    """
    pair, is_value = _in_list(_as_column(c))
    return F.when(is_value, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(v: Column, path: str | None = None) -> Column:
    """Type name of the value at ``path`` (``OBJECT<...>``, ``STRING``, ``VOID`` for null, ...).

    NULL when the key is missing or the variant itself is NULL.
    """
    target = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text; JSON null and a missing key give NULL."""
    return F.try_variant_get(v, path, "string")


def json_number(v: Column, path: str) -> Column:
    """A JSON number, or a string holding one, rounded half away from zero to an integer.

    Booleans, objects, arrays and non-numeric strings give NULL.
    """
    # Objects, arrays and non-numeric strings fail the cast; only booleans
    # convert to a number without being one, so rule them out by type.
    return F.when(json_kind(v, path) != "BOOLEAN", F.try_variant_get(v, path, "decimal(38,0)"))


def json_number_problem(v: Column, path: str) -> Column:
    """'missing' when the key is absent or null, 'not_numeric' when it holds no number, else NULL."""
    kind = json_kind(v, path)
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("missing"))
        .when(json_number(v, path).isNull(), F.lit("not_numeric"))
    )

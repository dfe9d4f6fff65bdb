"""Parse case-file bodies into case objects.

A body is valid when it is a JSON object or a top-level JSON array.  A valid
body yields one case object per document: the object itself (``elem_pos`` 0)
or each non-null array element (``elem_pos`` its zero-based index).  Invalid
bodies (for example truncated uploads) yield nothing and are listed by
:func:`invalid_case_files` so that a load can quarantine them.

Each body is validated with one streaming token scan (``json_object_keys``) and parsed once with
``from_json`` under a declared, optionally pruned, schema.  Both are JVM
expressions inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.schema import document_schema

_STARTS_WITH_BRACKET = r"^\s*\["
_STARTS_LIKE_DOCUMENTS = r"^\s*[\[{]"


def is_array_body(body: Column) -> Column:
    return body.rlike(_STARTS_WITH_BRACKET)


def body_is_valid(body: Column) -> Column:
    """True when ``body`` is a complete JSON object or array; false otherwise, never null."""
    # Between two fields of a wrapping object, a second document or any trailing text breaks the syntax
    # or adds a field.
    keys = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    return F.coalesce(body.rlike(_STARTS_LIKE_DOCUMENTS) & (keys == F.array(F.lit("body"), F.lit("end"))), F.lit(False))


def holds_only_objects(body: Column) -> Column:
    """True when a valid body is an object, or an array whose elements are objects or null."""
    elements = F.from_json(body, T.ArrayType(T.StringType()))
    strange = F.exists(elements, lambda e: e.isNotNull() & ~e.startswith("{"))
    return ~is_array_body(body) | F.coalesce(~strange, F.lit(True))


def parse_documents(body: Column, customer: list[str] | None = None, case: list[str] | None = None) -> Column:
    """The documents of a valid body as an array (an object body becomes a one-element array).

    Array elements that aren't objects become NULL; the objects beside them stay.
    """
    document = document_schema(customer, case)
    # from_json with an array schema wraps a single object into a one-element array.  One element of
    # another type makes it give up on the whole array, so such arrays are read element by element.
    whole = F.from_json(body, T.ArrayType(document))
    elements = F.from_json(F.when(is_array_body(body), body), T.ArrayType(T.StringType()))
    apart = F.transform(elements, lambda e: F.when(e.startswith("{"), F.from_json(e, document)))
    return F.when(body_is_valid(body), F.coalesce(whole, apart))


def parse_case_files(
    files: DataFrame,
    customer: list[str] | None = None,
    case: list[str] | None = None,
    keep: tuple[str, ...] = ("doc_seq", "file_name", "arrived_ts"),
) -> DataFrame:
    """Each file with ``valid`` and its parsed ``docs`` (NULL when invalid), from one pass over the body.

    Jobs that both quarantine invalid files and load the valid ones write
    this once and read the raw text no more.
    """
    body = F.col("body")
    return files.select(*keep, body_is_valid(body).alias("valid"), parse_documents(body, customer, case).alias("docs"))


def explode_case_objects(parsed: DataFrame, keep: tuple[str, ...] = ("doc_seq",)) -> DataFrame:
    """One row per case object (non-NULL document) of parsed files."""
    docs = parsed.select(*keep, F.posexplode("docs").alias("elem_pos", "doc"))
    return docs.where(F.col("doc").isNotNull()).select(
        *keep,
        F.col("elem_pos").cast("int").alias("elem_pos"),
        F.col("doc.customerCaseSummary.customer").alias("customer"),
        F.col("doc.customerCaseSummary.customerCase").alias("customer_case"),
    )


def case_objects(
    files: DataFrame,
    customer: list[str] | None = None,
    case: list[str] | None = None,
    keep: tuple[str, ...] = ("doc_seq",),
) -> DataFrame:
    """One row per case object of each valid file.

    Columns: the ``keep`` columns of the file, ``elem_pos``, ``customer`` and
    ``customer_case`` (structs).  ``customer`` and ``case`` prune the parsed
    schema to the named fields of each block.
    """
    parsed = files.select(*keep, parse_documents(F.col("body"), customer, case).alias("docs"))
    return explode_case_objects(parsed, keep)


def invalid_case_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON object or array: doc_seq, file_name, arrived_ts."""
    return files.where(~body_is_valid(F.col("body"))).select("doc_seq", "file_name", "arrived_ts")


def read_case_documents(spark, path: str, customer: list[str] | None = None, case: list[str] | None = None) -> DataFrame:
    """Case objects of the landed JSON files under ``path`` (one document or array per file)."""
    from casework.sources.tables import read_json_case_files

    return case_objects(read_json_case_files(spark, path), customer, case, keep=("doc_seq", "file_name"))

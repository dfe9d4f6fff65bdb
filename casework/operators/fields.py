"""List every field that JSON bodies really carry.

A declared schema drops what it doesn't name, and nothing tells.  Here each body is
walked as it is.  A task first adds up what it finds, so only a row per field, type
and batch leaves it, however many files there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
_FOUND = "path string, types array<string>, occurrences long, files long, first_doc_seq long"


def declared_paths(schema: T.DataType, path: str = "") -> set[str]:
    """The paths that a schema names, with ``[]`` for the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return {f"{path}[]"} | declared_paths(schema.elementType, f"{path}[]")
    if not isinstance(schema, T.StructType):
        return set()
    found = set()
    for field in schema.fields:
        below = f"{path}.{field.name}" if path else field.name
        found |= {below} | declared_paths(field.dataType, below)
    return found


def body_fields(body: str) -> dict[str, tuple[set[str], int]]:
    """The JSON types and the number of values at each path of one body."""
    found: dict[str, tuple[set[str], int]] = {}
    document = json.loads(body)
    # Elements of an outer array are documents of their own, and have no path.
    open_ = [("", x) for x in (document if isinstance(document, list) else [document])]
    while open_:
        path, value = open_.pop()
        if path:
            types, n = found.get(path, (set(), 0))
            types.add(_TYPES[type(value)])
            found[path] = types, n + 1
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}" if path else name, x) for name, x in value.items()]
        elif isinstance(value, list) and path:
            open_ += [(f"{path}[]", x) for x in value]
    return found


def field_inventory(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Each path in valid bodies (doc_seq, body): its types, values, files, first file, and whether ``schema`` covers it.

    A value that the schema reads as text keeps whatever lies within it, so paths below it are covered too.
    """
    declared = declared_paths(schema)
    texts = [x for x in sorted(declared) if not any(y.startswith((f"{x}.", f"{x}[]")) for y in declared)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, list] = {}
            for doc_seq, body in zip(batch["doc_seq"].to_pylist(), batch["body"].to_pylist(), strict=True):
                for path, (types, n) in body_fields(body).items():
                    known = total.setdefault(path, [set(), 0, 0, doc_seq])
                    known[0] |= types
                    known[1:] = known[1] + n, known[2] + 1, min(known[3], doc_seq)
            rows = [{"path": p, "types": sorted(t), "occurrences": n, "files": f, "first_doc_seq": d} for p, (t, n, f, d) in total.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("path", pa.string()), ("types", pa.list_(pa.string())), ("occurrences", pa.int64()), ("files", pa.int64()), ("first_doc_seq", pa.int64())
            ]))

    found = files.select("doc_seq", "body").mapInArrow(count, _FOUND)
    path = F.col("path")
    within_text = F.exists(F.array(*map(F.lit, texts)), lambda x: path.startswith(F.concat(x, F.lit("."))) | path.startswith(F.concat(x, F.lit("[]"))))
    return found.groupBy("path").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("types")))).alias("json_types"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("files").alias("files"),
        F.min("first_doc_seq").alias("first_doc_seq"),
    ).withColumn("declared", path.isin(sorted(declared)) | within_text)

"""Reference SQL (DuckDB dialect) that states what a query returns, one ``<query>.sql`` file each.

The files read views named like the input tables.  Three shorthands keep them
readable: ``{{name}}`` stands for the SQL of another query, ``{{objs}}`` stands for the case objects of valid case files
(columns doc_seq, elem_pos, cu = the customer block, cc = the case block, as
JSON), and ``{{utc:EXPR}}`` for EXPR parsed as a UTC time from the case-file
time shapes.  Run DuckDB with ``SET TimeZone = 'UTC'``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

CASE_OBJECTS = """(
  SELECT doc_seq, elem_pos,
         json_extract(doc, '$.customerCaseSummary.customer') AS cu,
         json_extract(doc, '$.customerCaseSummary.customerCase') AS cc
  FROM (
    SELECT doc_seq, 0 AS elem_pos, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM case_documents
    WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    UNION ALL
    SELECT doc_seq, elem_pos, json_extract(CASE WHEN json_valid(body) THEN body END, '$[' || elem_pos || ']') AS doc
    FROM (
      SELECT doc_seq, body, unnest(range(0, CAST(json_array_length(CASE WHEN json_valid(body) THEN body END) AS BIGINT))) AS elem_pos
      FROM case_documents
      WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
    )
  )
  WHERE json_type(doc) <> 'NULL'
)"""

UTC_TEMPLATE = """(CASE
  WHEN regexp_full_match({e}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
    THEN try_strptime({e}, '%Y-%m-%dT%H:%M:%S.%gZ')
  WHEN regexp_full_match({e}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_strptime({e}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({e}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')
    THEN timezone('UTC', try_strptime({e}, '%Y-%m-%dT%H:%M:%S%z'))
  WHEN regexp_full_match({e}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    THEN CAST(try_strptime({e}, '%Y-%m-%d') AS TIMESTAMP)
END)"""


def expand(text: str) -> str:
    text = text.replace("{{objs}}", CASE_OBJECTS)
    text = re.sub(r"\{\{(\w+)\}\}", lambda m: expand((HERE / f"{m.group(1)}.sql").read_text()), text)
    return re.sub(r"\{\{utc:(.+?)\}\}", lambda m: UTC_TEMPLATE.format(e=m.group(1)), text)


def event_changes(publish: str, published_at: str = "2025-07-01 00:00:00+00") -> str:
    """The events that only one of two publishes has, from the SQL of a publish."""
    old = publish
    for table, arrived in (("case_documents", "arrived_ts"), ("case_award_overrides", "received_ts")):
        old = old.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {arrived} < TIMESTAMPTZ '{published_at}')")
    only = "SELECT '{}' AS change, * FROM (SELECT * FROM {} EXCEPT SELECT * FROM {})"
    changes = f"{only.format('insert', 'now', 'before')} UNION ALL {only.format('delete', 'before', 'now')}"
    return f"WITH before AS MATERIALIZED ({old}), now AS MATERIALIZED ({publish}) {changes}"


def reference_sql() -> dict[str, str]:
    """Query name -> expanded reference SQL, for every ``.sql`` file beside this module."""
    found = {p.stem: expand(p.read_text()) for p in sorted(HERE.glob("*.sql"))}
    # A whole ingest publishes the same events.
    publish = found["publish_compensation_events"]
    return found | {"ingest_case_documents": publish, "published_event_changes": event_changes(publish)}

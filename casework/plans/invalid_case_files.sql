SELECT doc_seq, file_name, arrived_ts
FROM case_documents
WHERE NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) IN ('OBJECT', 'ARRAY'), false)

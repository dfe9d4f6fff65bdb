SELECT doc_seq, file_name, arrived_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY doc_seq) AS rn FROM case_documents
) WHERE rn = 1

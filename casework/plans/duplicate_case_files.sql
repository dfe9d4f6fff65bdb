SELECT min(doc_seq) AS first_doc_seq, count(*) AS copies, max(doc_seq) AS last_doc_seq,
       arg_min(arrived_ts, doc_seq) AS first_arrived_ts, arg_max(arrived_ts, doc_seq) AS last_arrived_ts
FROM case_documents GROUP BY body HAVING count(*) >= 2

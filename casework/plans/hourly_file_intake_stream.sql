WITH objs AS (SELECT doc_seq, count(*) AS n FROM {{objs}} o GROUP BY doc_seq)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', f.arrived_ts))) AS hour_start, count(*) AS files,
       count(*) FILTER (WHERE NOT coalesce((CASE WHEN json_valid(f.body) THEN json_type(f.body) END) IN ('OBJECT', 'ARRAY'), false)) AS invalid_files,
       CAST(coalesce(sum(objs.n), 0) AS BIGINT) AS case_objects
FROM case_documents f LEFT JOIN objs ON f.doc_seq = objs.doc_seq
GROUP BY date_trunc('hour', timezone('UTC', f.arrived_ts))

WITH n AS (
  SELECT doc_seq, max({{utc:(cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}}) AS newest_update
  FROM {{objs}} o GROUP BY doc_seq
)
SELECT f.doc_seq, f.file_name, f.arrived_ts, timezone('UTC', n.newest_update) AS newest_update,
       CAST(floor((epoch_us(f.arrived_ts) - epoch_us(timezone('UTC', n.newest_update))) / 3600000000.0) AS BIGINT) AS lag_hours
FROM case_documents f JOIN n ON f.doc_seq = n.doc_seq
WHERE n.newest_update IS NOT NULL AND epoch_us(f.arrived_ts) - epoch_us(timezone('UTC', n.newest_update)) > 86400000000

WITH RECURSIVE links AS (
  SELECT 'P:' || (cu->>'$.persistentCustomerId') AS a, 'A:' || (cu->>'$.customerAgent.recordId') AS b
  FROM {{objs}} o
  WHERE cu->>'$.persistentCustomerId' IS NOT NULL AND cu->>'$.customerAgent.recordId' IS NOT NULL
  UNION
  SELECT 'P:' || pcid, 'A:' || comp_typ_acct_nb FROM compensation_history WHERE pcid IS NOT NULL AND comp_typ_acct_nb IS NOT NULL
), edges AS (
  SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links
), nodes AS (SELECT DISTINCT src AS node FROM edges),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
)
SELECT node, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY node

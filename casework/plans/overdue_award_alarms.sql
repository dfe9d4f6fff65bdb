WITH versions AS (
  SELECT sfdc_comp_typ_id, comp_lst_mdfd_ts AS changed, upper(trim(comp_stt_cd)) AS status, comp_crtd_ts FROM compensation_history
), awards AS (
  SELECT sfdc_comp_typ_id, min(comp_crtd_ts) + INTERVAL 720 HOURS AS deadline,
         min(changed) FILTER (WHERE status IN ('COMPLETED', 'FAILED', 'VOID')) AS closed
  FROM versions GROUP BY sfdc_comp_typ_id
), late AS (
  SELECT * FROM awards
  WHERE (closed IS NULL OR closed > deadline) AND deadline <= (SELECT max(changed) FROM versions)
)
SELECT l.sfdc_comp_typ_id, l.deadline AS alarm_ts, first(v.status ORDER BY v.changed DESC, v.status DESC NULLS LAST) AS status
FROM late l LEFT JOIN versions v ON v.sfdc_comp_typ_id = l.sfdc_comp_typ_id AND v.changed <= l.deadline
GROUP BY l.sfdc_comp_typ_id, l.deadline

WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn
  FROM compensation_history
), c AS (SELECT coalesce(comp_typ_ds, '(none)') AS comp_typ_ds, upper(trim(comp_stt_cd)) AS s FROM cur WHERE rn = 1)
SELECT comp_typ_ds,
  count(*) FILTER (WHERE s = 'REQUESTED') AS requested,
  count(*) FILTER (WHERE s = 'IN-PROGRESS') AS in_progress,
  count(*) FILTER (WHERE s = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE s = 'FAILED') AS failed,
  count(*) FILTER (WHERE s = 'VOID') AS void,
  count(*) FILTER (WHERE s IS NULL OR s NOT IN ('REQUESTED', 'IN-PROGRESS', 'COMPLETED', 'FAILED', 'VOID')) AS other
FROM c GROUP BY comp_typ_ds

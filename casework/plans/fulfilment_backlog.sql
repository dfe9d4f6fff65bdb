WITH u AS (
  SELECT * FROM compensation_history WHERE comp_lst_mdfd_ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), cur AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn,
         min(comp_crtd_ts) OVER (PARTITION BY sfdc_comp_typ_id) AS first_crtd
  FROM u
)
SELECT sfdc_comp_typ_id, pcid, comp_typ_ds, upper(trim(comp_stt_cd)) AS status,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(first_crtd)) / 86400000000.0) AS INTEGER) AS open_days
FROM cur
WHERE rn = 1 AND upper(trim(comp_stt_cd)) IN ('REQUESTED', 'IN-PROGRESS')
  AND epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(first_crtd) > 30 * 86400000000

WITH d AS (SELECT DISTINCT * FROM compensation_history),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id
              ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST, curr_cd_txt DESC NULLS LAST, comp_amt DESC NULLS LAST) AS rn,
         min(comp_crtd_ts) OVER (PARTITION BY sfdc_comp_typ_id) AS first_crtd_ts,
         count(*) OVER (PARTITION BY sfdc_comp_typ_id) AS version_count
  FROM d
)
SELECT sfdc_comp_typ_id, sfdc_case_id, pcid, comp_typ_ds, comp_stt_cd, comp_amt, curr_cd_txt, sm_val_nb,
       comp_lst_mdfd_ts, first_crtd_ts, version_count
FROM r WHERE rn = 1

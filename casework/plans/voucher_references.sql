SELECT sfdc_comp_typ_id, comp_typ_ds, uuid_txt, chk_nb,
  CASE WHEN comp_typ_ds = 'ECV' THEN uuid_txt ELSE '' END AS emd_tkt_doc_nb,
  CASE WHEN comp_typ_ds = 'Check' THEN chk_nb WHEN comp_typ_ds = 'Delta Choices' THEN uuid_txt END AS trns_rfrn_cd
FROM (SELECT DISTINCT sfdc_comp_typ_id, comp_typ_ds, uuid_txt, chk_nb FROM compensation_history)

WITH c AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseComplaint[*]')) AS c
  FROM {{objs}} o
)
SELECT DISTINCT case_sfdc_case_id, case_nb,
  c->>'$.customerCaseAgent.recordId' AS sfdc_case_fdbk_id,
  c->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS fdbk_crtd_ts,
  c->>'$.complaintRecordTypeCode' AS rec_typ_id,
  c->>'$.cabinNum' AS cabn_cls_cd,
  c->>'$.cabinClassOperatingCarrierCode' AS oprg_crr_cd,
  c->>'$.complaintCityCode' AS case_fdbk_cty_nm,
  c->>'$.complaintLocationText' AS case_fdbk_loc_nm,
  c->>'$.complaintSsrText' AS ssr_psnt_ind,
  CASE WHEN json_type(c->'$.complaintCodes') = 'ARRAY'
       THEN list_transform(json_extract(c, '$.complaintCodes[*]'), lambda x: x->>'$') END AS complaintcodes_arr,
  CAST(len(list_filter(json_extract(c, '$.flightleg[*]'), lambda x: json_type(x) <> 'NULL')) AS INTEGER) AS leg_count
FROM c WHERE json_type(c) <> 'NULL'

WITH t AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.accountableDocument[*]')) AS t
  FROM {{objs}} o
)
SELECT DISTINCT case_sfdc_case_id, case_nb,
  t->>'$.customerCaseAgent.recordId' AS sfdc_tkt_id,
  t->>'$.customerCaseAgent.createdbyUserId' AS tkt_crtd_by_usr_id,
  t->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS tkt_lst_mdfd_ts,
  t->>'$.accountableDocumentCaseId' AS tkt_sfdc_case_id,
  t->>'$.accountableDocumentNum' AS tkt_doc_nb,
  t->>'$.ticketDesignatorCode' AS tkt_dsgtr_cd,
  t->>'$.seatId' AS seat_id
FROM t WHERE json_type(t) <> 'NULL'

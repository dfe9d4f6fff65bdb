SELECT doc_seq,
       CAST(elem_pos AS INTEGER) AS elem_pos,
       cu->>'$.persistentCustomerId' AS pcid,
       cu->>'$.customerAgent.recordId' AS sfdc_acct_id,
       cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
       cc->>'$.caseNum' AS case_nb,
       cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS case_lst_mdfd_txt
FROM {{objs}} o

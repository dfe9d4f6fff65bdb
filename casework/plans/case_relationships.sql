WITH contacts AS (
  SELECT cu->>'$.persistentCustomerId' AS pcid, cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseRelationship[*]')) AS contact
  FROM {{objs}} o
)
SELECT DISTINCT pcid, case_sfdc_case_id, case_nb, contact->>'$.contactId' AS contact_id, contact->>'$.role' AS role
FROM contacts WHERE json_type(contact) <> 'NULL'

WITH c AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         unnest(json_extract(cc, '$.customerCaseComplaint[*]')) AS c
  FROM {{objs}} o
), k AS (
  SELECT case_sfdc_case_id, c, unnest(json_extract(c, '$.complaintCodes[*]')) AS code
  FROM c WHERE json_type(c) <> 'NULL'
), g AS (
  SELECT case_sfdc_case_id, c, code, unnest(json_extract(c, '$.flightleg[*]')) AS g FROM k
)
SELECT DISTINCT case_sfdc_case_id,
  c->>'$.customerCaseAgent.recordId' AS sfdc_case_fdbk_id,
  code->>'$' AS complaintcodes,
  g->>'$.customerCaseAgent.recordId' AS flt_leg_id,
  g->>'$.flightleg.flightNum' AS flight_num,
  g->>'$.flightleg.scheduledOriginAirportCode' AS orig_airport_cd,
  g->>'$.flightleg.scheduledDestinationAirportCode' AS dest_airport_cd
FROM g WHERE json_type(g) <> 'NULL'

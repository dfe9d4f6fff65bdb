WITH l AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         unnest(json_extract(cc, '$.customerCaseFlightLeg[*]')) AS l
  FROM {{objs}} o
)
SELECT DISTINCT case_sfdc_case_id,
  l->>'$.customerCaseAgent.recordId' AS sfdc_flt_leg_id,
  l->>'$.caseFlightLegCaseId' AS flt_sfdc_case_id,
  CAST(l->>'$.costPerSegmentAmt' AS DECIMAL(18,2)) AS costpersegmentamt,
  CAST(l->>'$.mileageCnt' AS BIGINT) AS mileagecnt,
  CAST(l->>'$.mileagePercentageNum' AS DOUBLE) AS mileagepercentagenum,
  l->>'$.flightleg.flightNum' AS flight_num,
  l->>'$.flightleg.flightOriginDate' AS flight_origin_date,
  l->>'$.flightleg.scheduledOriginAirportCode' AS orig_airport_cd,
  l->>'$.flightleg.scheduledDestinationAirportCode' AS dest_airport_cd
FROM l WHERE json_type(l) <> 'NULL'

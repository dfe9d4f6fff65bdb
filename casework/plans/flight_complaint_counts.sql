WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(flightnum), '0+') THEN '0' ELSE ltrim(trim(flightnum), '0') END AS flight_num,
         CASE WHEN regexp_full_match(flightorigindate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(flightorigindate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(flightorigindate, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(flightorigindate, '%m/%d/%Y') AS DATE)
         END AS flight_date,
         sfdc_case_fdbk_id, sfdc_case_id, pcid
  FROM feedback_history
)
SELECT flight_num, flight_date, count(DISTINCT sfdc_case_fdbk_id) AS feedback_count,
       count(DISTINCT sfdc_case_id) AS case_count, count(DISTINCT pcid) AS customer_count
FROM r WHERE flight_num IS NOT NULL AND flight_date IS NOT NULL
GROUP BY flight_num, flight_date

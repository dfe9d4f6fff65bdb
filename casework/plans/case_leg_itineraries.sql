WITH l AS (
  SELECT DISTINCT sfdc_case_id, flightorigindate AS d,
         CASE WHEN regexp_full_match(trim(flightnum), '0+') THEN '0' ELSE ltrim(trim(flightnum), '0') END AS f,
         upper(trim(scheduledoriginairportcode)) AS o, upper(trim(scheduleddestinationairportcode)) AS x
  FROM feedback_history
  WHERE sfdc_case_id IS NOT NULL AND regexp_full_match(flightorigindate, '\d{4}-\d{2}-\d{2}')
    AND scheduledoriginairportcode IS NOT NULL AND scheduleddestinationairportcode IS NOT NULL
)
SELECT sfdc_case_id, CAST(count(*) AS INTEGER) AS leg_count,
       string_agg(o || '-' || x, '>' ORDER BY d, f NULLS FIRST, o, x) AS itinerary,
       CAST(try_strptime(min(d), '%Y-%m-%d') AS DATE) AS first_flight_date
FROM l GROUP BY sfdc_case_id

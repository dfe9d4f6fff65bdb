WITH o AS (
  SELECT sfdc_case_id, flightnum AS f, flightorigindate AS d, scheduledoriginairportcode AS a, scheduleddestinationairportcode AS b,
         '{' || concat_ws(',',
            CASE WHEN flightnum IS NOT NULL THEN '"flightNum":' || to_json(flightnum) END,
            CASE WHEN flightorigindate IS NOT NULL THEN '"flightOriginDate":' || to_json(flightorigindate) END,
            CASE WHEN scheduledoriginairportcode IS NOT NULL THEN '"scheduledOriginAirportCode":' || to_json(scheduledoriginairportcode) END,
            CASE WHEN scheduleddestinationairportcode IS NOT NULL THEN '"scheduledDestinationAirportCode":' || to_json(scheduleddestinationairportcode) END
         ) || '}' AS obj
  FROM feedback_history
)
SELECT sfdc_case_id AS fl_sfdc_case_id,
       '[' || string_agg(obj, ',' ORDER BY f NULLS FIRST, d NULLS FIRST, a NULLS FIRST, b NULLS FIRST) || ']' AS compensationflightlegs_str
FROM o GROUP BY sfdc_case_id

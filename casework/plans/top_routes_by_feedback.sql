WITH c AS (
  SELECT upper(trim(scheduledoriginairportcode)) AS origin, upper(trim(scheduleddestinationairportcode)) AS destination,
         count(DISTINCT sfdc_case_fdbk_id) AS feedback_count
  FROM feedback_history
  WHERE scheduledoriginairportcode IS NOT NULL AND scheduleddestinationairportcode IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT row_number() OVER (ORDER BY feedback_count DESC, origin, destination) AS rank, * FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, origin, destination, feedback_count FROM r WHERE rank <= 20

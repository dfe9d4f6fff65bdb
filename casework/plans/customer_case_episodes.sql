WITH p AS (
  SELECT pcid, sfdc_case_id, min(fdbk_crtd_ts) AS t
  FROM feedback_history WHERE pcid IS NOT NULL AND sfdc_case_id IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1209600000000 THEN 1 ELSE 0 END AS starts
  FROM p WINDOW w AS (PARTITION BY pcid ORDER BY t)
), e AS (
  SELECT *, sum(starts) OVER (PARTITION BY pcid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM g
)
SELECT pcid, CAST(episode_no AS INTEGER) AS episode_no, min(t) AS start_ts, max(t) AS end_ts, count(*) AS cases
FROM e GROUP BY pcid, episode_no

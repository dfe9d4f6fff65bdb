WITH p AS (
  SELECT pcid, sfdc_case_id, min(fdbk_crtd_ts) AS t
  FROM feedback_history WHERE pcid IS NOT NULL AND sfdc_case_id IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT a.pcid, a.t, count(*) AS n
  FROM p a JOIN p b ON a.pcid = b.pcid AND epoch_us(b.t) >= epoch_us(a.t) AND epoch_us(b.t) <= epoch_us(a.t) + 30 * 86400000000
  GROUP BY a.pcid, a.sfdc_case_id, a.t
), m AS (
  SELECT pcid, max(n) AS max_cases_30d FROM w GROUP BY pcid
)
SELECT m.pcid, m.max_cases_30d,
       (SELECT min(w.t) FROM w WHERE w.pcid = m.pcid AND w.n = m.max_cases_30d) AS first_window_start,
       (SELECT count(*) FROM p WHERE p.pcid = m.pcid) AS total_cases
FROM m WHERE m.max_cases_30d >= 3

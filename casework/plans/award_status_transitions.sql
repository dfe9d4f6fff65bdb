WITH d AS (
  SELECT DISTINCT sfdc_comp_typ_id, comp_lst_mdfd_ts, upper(trim(comp_stt_cd)) AS s
  FROM (SELECT DISTINCT * FROM compensation_history)
), m AS (
  SELECT *, lag(s) OVER w AS prev_s, row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts, s NULLS FIRST)
), k AS (
  SELECT sfdc_comp_typ_id, comp_lst_mdfd_ts, s FROM m WHERE rn = 1 OR s IS DISTINCT FROM prev_s
), t AS (
  SELECT sfdc_comp_typ_id, lag(s) OVER w AS from_status, s AS to_status, comp_lst_mdfd_ts AS changed_ts,
         lag(comp_lst_mdfd_ts) OVER w AS prev_ts, row_number() OVER w AS rn
  FROM k WINDOW w AS (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts, s NULLS FIRST)
)
SELECT sfdc_comp_typ_id, from_status, to_status, changed_ts,
       (epoch_us(changed_ts) - epoch_us(prev_ts)) / 3600000000.0 AS hours_in_from
FROM t WHERE rn > 1

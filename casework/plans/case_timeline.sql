WITH times AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS id, min({{utc:cc->>'$.caseCreatedDate'}}) AS created, max({{utc:cc->>'$.caseClosedUtcTs'}}) AS closed
  FROM {{objs}} o GROUP BY 1
), events AS (
  SELECT id AS sfdc_case_id, timezone('UTC', created) AS event_ts, 'created' AS event_type, id AS record_id, CAST(NULL AS VARCHAR) AS detail FROM times
  UNION SELECT id, timezone('UTC', closed), 'closed', id, NULL FROM times
  UNION SELECT sfdc_case_id, comp_lst_mdfd_ts, 'award', sfdc_comp_typ_id, comp_stt_cd FROM compensation_history
  UNION SELECT sfdc_case_id, fdbk_crtd_ts, 'feedback', sfdc_case_fdbk_id, NULL FROM feedback_history
  UNION SELECT sfdc_case_id, pnr_crtd_ts, 'booking', sfdc_pnr_id, pnr_rec_locr_id FROM booking_history
  UNION SELECT sfdc_case_id, tkt_crtd_ts, 'ticket', sfdc_tkt_id, tkt_doc_nb FROM ticket_history
)
SELECT sfdc_case_id,
       row_number() OVER (PARTITION BY sfdc_case_id ORDER BY event_ts, event_type, record_id NULLS FIRST, detail NULLS FIRST) AS event_no,
       event_ts, event_type, record_id, detail
FROM events WHERE sfdc_case_id IS NOT NULL AND event_ts IS NOT NULL

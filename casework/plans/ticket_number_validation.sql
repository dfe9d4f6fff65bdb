WITH d AS (SELECT DISTINCT * FROM ticket_history),
c AS (SELECT *, regexp_replace(tkt_doc_nb, '[ -]', '', 'g') AS clean,
             coalesce(regexp_full_match(regexp_replace(tkt_doc_nb, '[ -]', '', 'g'), '[0-9]{13}'), false) AS valid FROM d)
SELECT sfdc_tkt_id, sfdc_case_id, tkt_doc_nb AS raw_doc_nb, CASE WHEN valid THEN clean END AS clean_doc_nb, valid FROM c

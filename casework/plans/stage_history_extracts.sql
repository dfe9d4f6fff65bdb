SELECT pcid, sfdc_case_id, flightnum, flightorigindate, scheduledoriginairportcode, scheduleddestinationairportcode
FROM feedback_history

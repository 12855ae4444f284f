-- Both kinds of event, with their week.
SELECT *,
    CAST(date_trunc('week', recognised_date) AS DATE) AS week_start_date,
    CAST(date_trunc('week', recognised_date) AS DATE) + 6 AS week_end_date
FROM (SELECT * FROM recognition_events UNION ALL SELECT * FROM credit_note_events)

-- All rows under the id of the newest batch.
SELECT * FROM submissions
WHERE batch_id = (SELECT arg_max(batch_id, (submission_date, batch_id)) FROM submissions)

-- The log per row type.
SELECT row_type, count(*) AS row_count,
    min(submission_date) AS first_submission, max(submission_date) AS last_submission,
    CAST(round(coalesce(sum(dr), 0), 2) AS DECIMAL(28, 2)) AS total_dr,
    CAST(round(coalesce(sum(cr), 0), 2) AS DECIMAL(28, 2)) AS total_cr
FROM submissions
GROUP BY ALL

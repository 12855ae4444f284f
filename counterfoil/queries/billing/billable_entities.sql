-- Units, services and penalties together.
SELECT * FROM billable_units
UNION ALL SELECT * FROM billable_services
UNION ALL SELECT * FROM billable_penalties

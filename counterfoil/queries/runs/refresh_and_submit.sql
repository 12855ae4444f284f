-- The sent rows of today's journal against the given state.
SELECT * EXCLUDE (trial) FROM trial_batches WHERE trial = 'refreshed' AND row_type <> 'RESTATEMENT'

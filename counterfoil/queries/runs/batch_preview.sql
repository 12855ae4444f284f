-- The batch of the given snapshot against the given state.
SELECT * EXCLUDE (trial) FROM trial_batches WHERE trial = 'stored'

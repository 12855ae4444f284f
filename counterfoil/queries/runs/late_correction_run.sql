-- The log of two runs on empty stores.
SELECT * EXCLUDE (trial) FROM trial_batches WHERE trial = 'late'

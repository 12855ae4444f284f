-- Keys per action.
SELECT action AS next_batch_action, count(*) AS row_count FROM snapshot_state_diff GROUP BY ALL

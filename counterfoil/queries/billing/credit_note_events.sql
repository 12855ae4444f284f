-- The events of credit notes.
SELECT * EXCLUDE (document, created_at) FROM credit_note_history

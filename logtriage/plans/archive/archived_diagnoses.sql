-- The sections that are never parsed bear on no verdict.
SELECT * FROM attempt_diagnoses

-- Joining bucket by bucket changes no row.
SELECT * FROM failed_attempts

-- The index rules out no log in which a full scan finds a line.
SELECT * FROM first_error_lines

-- The index rules out no line that a full scan finds.
SELECT * FROM rm_line_search

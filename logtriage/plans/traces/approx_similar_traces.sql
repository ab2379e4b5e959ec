WITH members AS (
    SELECT shape, len(string_split(shape, ' ')) AS size, unnest(string_split(shape, ' ')) AS frame_name
    FROM trace_shapes
)
SELECT a.shape AS shape_a, b.shape AS shape_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.frame_name = b.frame_name AND a.shape < b.shape
GROUP BY a.shape, b.shape, a.size, b.size
HAVING similarity >= 0.8

WITH RECURSIVE links AS (
    SELECT shape_a, shape_b FROM approx_similar_traces UNION ALL SELECT shape_b, shape_a FROM approx_similar_traces
), reached AS (
    SELECT shape, shape AS relative FROM trace_shapes
    UNION
    SELECT shape_b, relative FROM reached JOIN links ON shape = shape_a AND relative < shape_b
)
SELECT shape, traces, family, count(*) OVER same_family AS family_shapes,
       sum(traces) OVER same_family::BIGINT AS family_traces
FROM trace_shapes JOIN (SELECT shape, min(relative) AS family FROM reached GROUP BY shape) USING (shape)
WINDOW same_family AS (PARTITION BY family)

WITH RECURSIVE hits AS (
    SELECT host, released_at AS hit_at FROM executors_with_blame WHERE is_blamed AND released_at IS NOT NULL
), rests AS (
    SELECT DISTINCT host, NULL::TIMESTAMP AS excluded_from, '-infinity'::TIMESTAMP AS excluded_until,
                    0::BIGINT AS strikes
    FROM hits
    UNION ALL
    SELECT host, min(hit_at), min(hit_at) + INTERVAL 48 HOURS, arg_min(recent, hit_at)
    FROM (SELECT host, latest.hit_at, count(*) AS recent
          FROM rests JOIN (SELECT DISTINCT * FROM hits) latest USING (host) JOIN hits earlier USING (host)
          WHERE earlier.hit_at BETWEEN greatest(excluded_until, latest.hit_at - INTERVAL 72 HOURS) AND latest.hit_at
          GROUP BY ALL)
    WHERE recent >= 2
    GROUP BY host
)
SELECT host, excluded_from, excluded_until, strikes, count(*) FILTER (within) AS displaced,
       count(*) FILTER (within AND is_blamed) AS displaced_blamed
FROM (SELECT *, allocated_at > excluded_from AND allocated_at < excluded_until AS within
      FROM rests JOIN executors_with_blame USING (host)
      WHERE excluded_from IS NOT NULL)
GROUP BY ALL

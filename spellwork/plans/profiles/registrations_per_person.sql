SELECT kind, registrations, count(*) AS people, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS people_share
FROM (
    SELECT 'all' AS kind, count(*) AS registrations FROM application GROUP BY ute_id
    UNION ALL
    SELECT 'first', count(*) FROM application WHERE candidatura_rinsc = 'N' GROUP BY ute_id
)
GROUP BY kind, registrations

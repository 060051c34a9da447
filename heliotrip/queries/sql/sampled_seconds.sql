-- uses: repair_durations
WITH days AS (
    SELECT c_id, d, epoch(ts)::BIGINT AS second, floor((second - 1) / 86400)::BIGINT AS day_number
    FROM repair_durations
)
SELECT c_id, DATE '1970-01-01' + day_number::INTEGER AS day, count(*) AS readings,
       list_unique(flatten(list(range(greatest(second - d, day_number * 86400), second))))::BIGINT
           AS sampled_seconds
FROM days
GROUP BY c_id, day_number

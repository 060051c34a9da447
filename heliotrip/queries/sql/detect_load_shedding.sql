-- uses: repair_durations, run_circuits
WITH covers AS (
    SELECT run_id, c_id, (epoch(ts) - epoch(t0))::BIGINT AS elapsed,
           range(greatest(elapsed - d, if(elapsed > 0, 0, -300)), elapsed) AS seconds
    FROM run_circuits JOIN repair_durations USING (c_id)
    WHERE elapsed BETWEEN -300 AND 300
)
SELECT run_id, c_id,
       list_unique(flatten(list(if(elapsed <= 0, seconds, []))))::BIGINT AS pre_event_sampled_seconds,
       list_unique(flatten(list(if(elapsed > 0, seconds, []))))::BIGINT AS post_event_sampled_seconds,
       if(pre_event_sampled_seconds > 180 AND post_event_sampled_seconds = 0, 'UFLS Dropout', 'No UFLS Dropout')
           AS ufls_status
FROM covers
GROUP BY run_id, c_id

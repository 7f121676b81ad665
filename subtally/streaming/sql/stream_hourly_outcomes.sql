-- The outcomes of the distinct messages per clock hour.
SELECT date_trunc('hour', occurred_at) AS hour_start,
    count(*) FILTER (outcome = 'success') AS succeeded,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'refunded') AS refunded,
    count(*) - succeeded - failed - refunded AS unrecognised,
    (20000 * failed + succeeded + failed) // nullif(2 * (succeeded + failed), 0) / 100
        AS failure_pct
FROM (SELECT DISTINCT * FROM charge_results)
GROUP BY hour_start

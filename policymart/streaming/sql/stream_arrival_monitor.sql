-- uses: screened_feed_rows
SELECT
    feed, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, count(*) AS line_count,
    count(reason) AS rejected_lines,
    count(*) FILTER (reason IS NULL AND snapshot_month < '201011') AS late_lines,
    line_count - rejected_lines - late_lines AS loadable_lines
FROM screened_feed_rows
GROUP BY feed, arrival_day

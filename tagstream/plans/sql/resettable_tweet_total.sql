WITH log AS (
  SELECT DISTINCT batch_id, timezone('UTC', batch_time) AS batch_time, topic, "partition", from_offset, until_offset
  FROM batch_offsets
),
spine AS (SELECT DISTINCT batch_id, batch_time FROM log),
tweets AS (SELECT DISTINCT topic, "partition", "offset" FROM tweet_records),
resets AS (SELECT DISTINCT topic, "partition", "offset" FROM reset_records),
n_per AS (
  SELECT l.batch_id, count(*) AS n FROM tweets t JOIN log l
    ON l.topic = t.topic AND l."partition" = t."partition"
   AND t."offset" >= l.from_offset AND t."offset" < l.until_offset
  WHERE t.topic = 'twitter-topic' GROUP BY l.batch_id
),
r_per AS (
  SELECT DISTINCT l.batch_id FROM resets r JOIN log l
    ON l.topic = r.topic AND l."partition" = r."partition"
   AND r."offset" >= l.from_offset AND r."offset" < l.until_offset
  WHERE r.topic = 'reset-value-topic'
),
b AS (
  SELECT s.batch_id, s.batch_time, coalesce(n_per.n, 0) AS n, r_per.batch_id IS NOT NULL AS reset
  FROM spine s LEFT JOIN n_per USING (batch_id) LEFT JOIN r_per USING (batch_id)
),
seg AS (
  SELECT *, sum(CASE WHEN reset THEN 1 ELSE 0 END) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS s
  FROM b
)
SELECT batch_id, batch_time, n, reset,
  CAST(sum(n) OVER (PARTITION BY s ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM seg

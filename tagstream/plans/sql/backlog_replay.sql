WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
log AS (
  SELECT DISTINCT batch_id, timezone('UTC', batch_time) AS batch_time, topic, "partition", from_offset, until_offset
  FROM batch_offsets
),
spine AS (SELECT DISTINCT batch_id, batch_time FROM log),
stops AS (
  SELECT * FROM (SELECT batch_id, batch_time, lag(batch_time) OVER (ORDER BY batch_id) AS stopped FROM spine)
  WHERE batch_time > stopped + INTERVAL 10 SECOND
),
intervals AS (
  SELECT batch_id, batch_time, stopped, unnest(list_append(
           generate_series(stopped + INTERVAL 10 SECOND, batch_time - INTERVAL 1 MICROSECOND, INTERVAL 10 SECOND), batch_time)) AS interval_end
  FROM stops
),
member AS (
  SELECT r.*, l.batch_id
  FROM recs r JOIN log l
    ON l.topic = 'twitter-topic' AND r.topic = l.topic AND r."partition" = l."partition"
   AND r."offset" >= l.from_offset AND r."offset" < l.until_offset
),
dealt AS (
  SELECT m.batch_id, m.tags, m."partition", m."offset",
         coalesce(min(i.interval_end) FILTER (i.interval_end > m.ts), max(i.interval_end)) AS interval_end
  FROM member m JOIN intervals i USING (batch_id)
  GROUP BY ALL
),
tag_n AS (SELECT interval_end, hashtag, count(*) AS n FROM (SELECT interval_end, unnest(tags) AS hashtag FROM dealt) GROUP BY ALL),
reports AS (
  SELECT interval_end, string_agg(hashtag || '|' || n || chr(10), '' ORDER BY n DESC, hashtag) AS report FROM tag_n GROUP BY ALL
),
counts AS (SELECT interval_end, count(*) AS n FROM dealt GROUP BY ALL),
earlier AS (SELECT s.batch_id, count(m.batch_id) AS n FROM stops s LEFT JOIN member m ON m.batch_id < s.batch_id GROUP BY ALL)
SELECT i.interval_end, coalesce(c.n, 0) AS n, coalesce(r.report, '') AS report,
       CAST(e.n + sum(coalesce(c.n, 0)) OVER (PARTITION BY i.batch_id ORDER BY i.interval_end) AS BIGINT) AS total
FROM intervals i JOIN earlier e USING (batch_id)
LEFT JOIN counts c USING (interval_end) LEFT JOIN reports r USING (interval_end)

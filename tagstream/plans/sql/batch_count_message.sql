WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
log AS (
  SELECT DISTINCT batch_id, timezone('UTC', batch_time) AS batch_time, topic, "partition", from_offset, until_offset
  FROM batch_offsets
),
spine AS (SELECT DISTINCT batch_id, batch_time FROM log),
member AS (
  SELECT r.*, l.batch_id, l.batch_time
  FROM recs r JOIN log l
    ON l.topic = 'twitter-topic' AND r.topic = l.topic AND r."partition" = l."partition"
   AND r."offset" >= l.from_offset AND r."offset" < l.until_offset
),
occ AS (
  SELECT batch_id, batch_time, unnest(tags) AS hashtag FROM member
),
counts AS (
  SELECT batch_id, batch_time, hashtag, count(*) AS n FROM occ GROUP BY ALL
),
per_batch AS (
  SELECT s.batch_id, s.batch_time, count(m.batch_id) AS n
  FROM spine s LEFT JOIN member m USING (batch_id) GROUP BY ALL
)
SELECT batch_id, 'Preprocessed tweets in last 10 seconds (' || n || ' total tweets):' AS message FROM per_batch

WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
counts AS (SELECT hashtag, count(*) AS n FROM (SELECT unnest(tags) AS hashtag FROM recs) GROUP BY hashtag)
SELECT hashtag, CAST(n AS DOUBLE) AS n_est
FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)

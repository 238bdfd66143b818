WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
)
SELECT hashtag, count(*) AS n FROM (SELECT unnest(tags) AS hashtag FROM recs) GROUP BY hashtag

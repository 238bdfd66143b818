WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
occ AS (SELECT topic, "partition", "offset", unnest(tags) AS hashtag FROM recs),
counts AS (
  SELECT hashtag, count(*) AS n, count(DISTINCT (topic, "partition", "offset")) AS tweets
  FROM occ GROUP BY hashtag
)
SELECT hashtag, n, tweets, row_number() OVER (ORDER BY n DESC, hashtag) AS pos FROM counts

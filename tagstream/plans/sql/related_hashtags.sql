WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         list_distinct(regexp_extract_all(CAST(value AS VARCHAR), '#\w+')) AS tags
  FROM tweet_records
),
uses AS (SELECT topic, "partition", "offset", unnest(tags) AS hashtag FROM (
  SELECT DISTINCT topic, "partition", "offset", list_sort(tags) AS tags FROM recs)),
n AS (SELECT hashtag, count(*) AS uses FROM uses GROUP BY ALL),
pairs AS (
  SELECT a.hashtag, b.hashtag AS other, count(*) AS tweets
  FROM uses a JOIN uses b USING (topic, "partition", "offset")
  WHERE a.hashtag < b.hashtag
  GROUP BY ALL
)
SELECT p.hashtag, p.other, p.tweets, p.tweets / (a.uses + b.uses - p.tweets) AS overlap
FROM pairs p JOIN n a ON a.hashtag = p.hashtag JOIN n b ON b.hashtag = p.other

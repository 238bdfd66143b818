WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
counts AS (SELECT hashtag, count(*) AS n FROM (SELECT unnest(tags) AS hashtag FROM recs) GROUP BY hashtag),
folded AS (SELECT lower(hashtag) AS folded, hashtag, n FROM counts),
groups AS (SELECT folded, count(*) AS spellings FROM folded GROUP BY folded)
SELECT folded, hashtag, n, spellings FROM folded JOIN groups USING (folded) WHERE spellings > 1

WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset",
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
)
SELECT "partition", "offset", CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, unnest(tags) AS hashtag
FROM recs

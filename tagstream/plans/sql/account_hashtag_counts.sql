WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key,
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
)
SELECT CAST(key AS VARCHAR) AS account,
  count(*) AS records,
  count(*) FILTER (WHERE len(tags) > 0) AS tagged,
  CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS uses
FROM recs GROUP BY key

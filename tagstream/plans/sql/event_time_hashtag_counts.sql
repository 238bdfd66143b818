WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp, timestampType,
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM tweet_records
),
occ AS (
  SELECT make_timestamp(CAST(floor(epoch_us(timestamp) / 10000000) AS BIGINT) * 10000000) AS window_start,
         unnest(tags) AS hashtag
  FROM recs WHERE timestampType <> -1
)
SELECT window_start, hashtag, count(*) AS n FROM occ GROUP BY ALL

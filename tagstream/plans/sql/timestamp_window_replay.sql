WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", value, timestamp, timestampType FROM tweet_records
),
r AS (
  SELECT CAST(floor(epoch_us(timestamp) / 10000000) AS BIGINT) AS slot,
         regexp_extract_all(CAST(value AS VARCHAR), '#\w+') AS tags
  FROM recs WHERE timestampType <> -1
),
spine AS (SELECT unnest(range((SELECT min(slot) FROM r), (SELECT max(slot) FROM r) + 1)) AS slot),
per_slot AS (SELECT slot, count(*) AS n FROM r GROUP BY slot),
occ AS (SELECT slot, unnest(tags) AS hashtag FROM r),
c AS (SELECT slot, hashtag, count(*) AS n FROM occ GROUP BY ALL),
rep AS (
  SELECT slot, string_agg(hashtag || '|' || n || chr(10), '' ORDER BY n DESC, hashtag) AS report
  FROM c GROUP BY slot
)
SELECT make_timestamp(s.slot * 10000000) AS batch_start,
  coalesce(p.n, 0) AS n,
  coalesce(rep.report, '') AS report,
  CAST(sum(coalesce(p.n, 0)) OVER (ORDER BY s.slot ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM spine s LEFT JOIN per_slot p USING (slot) LEFT JOIN rep USING (slot)

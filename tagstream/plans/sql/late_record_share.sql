WITH recs AS (
  SELECT DISTINCT t.topic, t."partition", t."offset", t.key, t.timestamp, t.timestampType, l.batch_time
  FROM tweet_records t
  JOIN (SELECT DISTINCT * FROM batch_offsets) l
    ON l.topic = 'twitter-topic' AND t.topic = l.topic AND t."partition" = l."partition"
   AND t."offset" >= l.from_offset AND t."offset" < l.until_offset
),
lags AS (
  SELECT key,
    CASE WHEN timestampType <> -1
      THEN (epoch_us(batch_time) - epoch_us(timestamp)) / 1000000.0 END AS lag
  FROM recs
)
SELECT CAST(key AS VARCHAR) AS account,
  count(*) AS records,
  count(lag) AS timed,
  count(*) FILTER (WHERE lag > 20) AS late,
  CASE WHEN count(lag) > 0 THEN (count(*) FILTER (WHERE lag > 20)) / count(lag) END AS late_share
FROM lags GROUP BY key

SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp, timestampType
FROM tweet_records

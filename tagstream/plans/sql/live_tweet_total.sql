SELECT count(*) AS total
FROM (SELECT DISTINCT topic, "partition", "offset" FROM tweet_records)

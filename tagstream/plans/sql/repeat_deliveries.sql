SELECT "partition", "offset", count(*) AS copies
FROM tweet_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1

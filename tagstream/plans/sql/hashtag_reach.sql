WITH uses AS (
  SELECT DISTINCT topic, "partition", "offset", CAST(key AS VARCHAR) AS account,
         unnest(regexp_extract_all(CAST(value AS VARCHAR), '#\w+')) AS hashtag
  FROM tweet_records
),
by_account AS (SELECT hashtag, account, count(*) AS n FROM uses WHERE account IS NOT NULL GROUP BY ALL),
top AS (
  SELECT hashtag, count(*) OVER (PARTITION BY hashtag) AS accounts, account, n,
         row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, account) AS place
  FROM by_account
)
SELECT u.hashtag, count(*) AS tweets, coalesce(any_value(t.accounts), 0) AS accounts,
       any_value(t.account) AS top_account, coalesce(any_value(t.n), 0) AS top_tweets
FROM uses u LEFT JOIN top t ON t.hashtag = u.hashtag AND t.place = 1
GROUP BY u.hashtag

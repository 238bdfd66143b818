WITH rows AS (SELECT topic, "partition", "offset", count(*) AS copies FROM tweet_records GROUP BY ALL),
runs AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM rows
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats
FROM runs GROUP BY topic, "partition", run

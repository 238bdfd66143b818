WITH ranges AS (
  SELECT DISTINCT batch_id, "partition", from_offset, until_offset
  FROM batch_offsets WHERE topic = 'twitter-topic'
),
hits AS (
  SELECT r.batch_id, r."partition", count(*) AS rows_in, count(DISTINCT t."offset") AS found
  FROM ranges r JOIN tweet_records t
    ON t.topic = 'twitter-topic' AND t."partition" = r."partition"
   AND t."offset" >= r.from_offset AND t."offset" < r.until_offset
  GROUP BY r.batch_id, r."partition"
)
SELECT r.batch_id, r."partition",
  r.until_offset - r.from_offset AS span,
  coalesce(h.found, 0) AS found,
  r.until_offset - r.from_offset - coalesce(h.found, 0) AS missing,
  coalesce(h.rows_in, 0) - coalesce(h.found, 0) AS extra_rows
FROM ranges r LEFT JOIN hits h USING (batch_id, "partition")

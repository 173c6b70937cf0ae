SELECT post_id, f.ts AS ts, f.arrival_ts AS arrival_ts, f.user_id AS user_id, f.lang AS lang, f.text AS text
FROM (
  SELECT post_id, arg_min({'ts': ts, 'arrival_ts': arrival_ts, 'user_id': user_id, 'lang': lang, 'text': text}, (arrival_ts, text IS NULL, text, ts IS NULL, ts, lang IS NULL, lang, user_id IS NULL, user_id)) AS f
  FROM posts GROUP BY post_id
)

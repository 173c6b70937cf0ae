WITH uniq AS (
  SELECT post_id, f.ts AS ts, f.text AS text
  FROM (SELECT post_id, arg_min({'ts': ts, 'text': text}, (arrival_ts, text IS NULL, text, ts IS NULL, ts, lang IS NULL, lang, user_id IS NULL, user_id)) AS f FROM posts GROUP BY post_id)
),
measured AS (
  SELECT post_id, ts, text,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks,
         length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS n_chars
  FROM uniq WHERE text IS NOT NULL
),
tagged AS (
  SELECT post_id, ts, substr(t, 2) AS tag
  FROM (SELECT post_id, ts, unnest(toks) AS t FROM measured)
  WHERE starts_with(t, '#')
),
windows AS (
  SELECT m.*, time_bucket(INTERVAL 30 SECOND, m.ts) - i * INTERVAL 30 SECOND AS window_start
  FROM measured m, range(10) r(i) WHERE m.ts IS NOT NULL
)
, wt AS (
  SELECT time_bucket(INTERVAL 30 SECOND, ts) - i * INTERVAL 30 SECOND AS window_start, tag
  FROM tagged, range(10) r(i) WHERE ts IS NOT NULL
), c AS (SELECT window_start, tag, count(*) AS n FROM wt GROUP BY ALL),
best AS (SELECT tag, arg_max(window_start, n * 1e12 - epoch(window_start)) AS window_start, max(n) AS n FROM c GROUP BY tag),
tot AS (SELECT tag, count(*) AS n_total FROM tagged GROUP BY tag)
SELECT tot.tag, best.window_start, coalesce(best.n, 0) AS n, tot.n_total FROM tot LEFT JOIN best USING (tag)

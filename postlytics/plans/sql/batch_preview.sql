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
SELECT batch_start, rank, post_id, text, n_chars, n_words, hashtags FROM (
  SELECT date_trunc('second', ts) AS batch_start,
         CAST(row_number() OVER (PARTITION BY date_trunc('second', ts) ORDER BY ts, post_id) AS INTEGER) AS rank,
         post_id, text, CAST(n_chars AS INTEGER) AS n_chars, CAST(len(toks) AS INTEGER) AS n_words,
         list_transform(list_filter(toks, lambda t: starts_with(t, '#')), lambda t: substr(t, 2)) AS hashtags
  FROM measured WHERE ts IS NOT NULL
) WHERE rank <= 10

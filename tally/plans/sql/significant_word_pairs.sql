-- Neighbouring words that recur more often than chance explains, by their log-likelihood ratio.
WITH l AS (
  SELECT regexp_extract_all(unnest(string_split_regex(body, '\r\n|\r|\n')), '[^ \t\n\r\f]+') AS w FROM text_blocks WHERE body IS NOT NULL
), o AS (
  SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM l WHERE len(w) > 1
), c AS (
  SELECT p[1] AS first_word, p[2] AS second_word, count(*)::BIGINT AS n FROM o GROUP BY ALL
), s AS (
  SELECT *, sum(n) OVER (PARTITION BY first_word)::DOUBLE AS a, sum(n) OVER (PARTITION BY second_word)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t FROM c
), r AS (
  SELECT *, 2 * (n * ln(n / (a * b / t)) + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
                 + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
                 + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END) AS score
  FROM s WHERE n >= 2 AND n > a * b / t
)
SELECT first_word, second_word, n, score FROM r WHERE score >= 10.83

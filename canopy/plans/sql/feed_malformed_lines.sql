-- Failing data lines of every delivery.
WITH lines AS (
    SELECT file_name, loaded_at, line_no, line, regexp_replace(line, '\r$', '') AS t FROM cost_feed
),
split AS (
    SELECT *,
           regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){4}') AS rec_ok,
           regexp_extract(t, '^((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*)),((?:"(?:[^"]|"")*"|[^,"]*))$',
                          ['f1', 'f2', 'f3', 'f4', 'f5']) AS f
    FROM lines
),
unquoted AS (
    SELECT file_name, loaded_at, line_no, line, rec_ok,
           nullif(CASE WHEN starts_with(f.f1, '"') THEN replace(f.f1[2:-2], '""', '"') ELSE f.f1 END, '') AS id,
           nullif(CASE WHEN starts_with(f.f2, '"') THEN replace(f.f2[2:-2], '""', '"') ELSE f.f2 END, '') AS d,
           nullif(CASE WHEN starts_with(f.f3, '"') THEN replace(f.f3[2:-2], '""', '"') ELSE f.f3 END, '') AS a,
           nullif(CASE WHEN starts_with(f.f4, '"') THEN replace(f.f4[2:-2], '""', '"') ELSE f.f4 END, '') AS costcenterid,
           nullif(CASE WHEN starts_with(f.f5, '"') THEN replace(f.f5[2:-2], '""', '"') ELSE f.f5 END, '') AS description
    FROM split
),
checked AS (
    SELECT *,
           CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS date,
           CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS amount,
           line_no <> 1 AND NOT (
               rec_ok
               AND (d IS NULL OR (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL))
               AND (a IS NULL OR (regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(a AS DECIMAL(18,2)) IS NOT NULL))
           ) AS failed
    FROM unquoted
),
deliveries AS (
    SELECT file_name, loaded_at, bool_or(failed) AS rejected,
           loaded_at = min(loaded_at) OVER (PARTITION BY file_name) AS earliest
    FROM checked GROUP BY file_name, loaded_at
)
SELECT file_name, loaded_at, line_no, line FROM checked WHERE failed

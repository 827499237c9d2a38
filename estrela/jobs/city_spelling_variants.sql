-- Raw spellings per cleaned city, claim rows, and the accent-free city.
WITH s AS (SELECT Local_Sinistro AS raw, count(*) AS n FROM cargas_sinistro GROUP BY Local_Sinistro),
c AS (SELECT upper(replace(regexp_replace(CASE WHEN raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE raw END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS cidade, count(*) AS grafias, CAST(sum(n) AS BIGINT) AS linhas FROM s GROUP BY 1)
SELECT cidade, grafias, linhas, strip_accents(cidade) AS sem_acento FROM c

-- Every claim's cleaned city with its first-seen city key.
WITH c AS (SELECT _ord, upper(replace(regexp_replace(CASE WHEN Local_Sinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Local_Sinistro END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS cidade FROM cargas_sinistro),
d AS (SELECT cidade, min(_ord) + 1 AS id_cidade FROM c GROUP BY cidade)
SELECT c._ord, c.cidade, d.id_cidade FROM c LEFT JOIN d ON c.cidade IS NOT DISTINCT FROM d.cidade

-- City dimension: cleaned claim cities keyed by 1 + their first file position.
WITH claims AS (
  SELECT _ord, CodSinistro, DataSinistro, Carro_CodCarro,
         upper(replace(regexp_replace(CASE WHEN Local_Sinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Local_Sinistro END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS cidade
  FROM cargas_sinistro)
SELECT cidade, DATE '2022-06-15' AS data_criacao, min(_ord) + 1 AS id_cidade FROM claims GROUP BY cidade

-- Rows and key sum of the six stored dimensions.
SELECT 'dim_carros' AS tabela, count(*) AS linhas, CAST(sum(id_carro) AS BIGINT) AS soma_chave
FROM (
WITH cars AS (
  SELECT _ord, ID,
         upper(replace(regexp_replace(CASE WHEN Marca IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Marca END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS marca,
         upper(replace(regexp_replace(CASE WHEN Modelo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Modelo END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS modelo,
         upper(replace(regexp_replace(CASE WHEN Placa IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Placa END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS placa
  FROM cargas_carro)
SELECT DISTINCT ID AS id_carro, placa, DATE '2022-06-15' AS data_criacao FROM cars
) t
UNION ALL
SELECT 'dim_carros_marcas' AS tabela, count(*) AS linhas, CAST(sum(id_carro_marca) AS BIGINT) AS soma_chave
FROM (
WITH cars AS (
  SELECT _ord, ID,
         upper(replace(regexp_replace(CASE WHEN Marca IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Marca END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS marca,
         upper(replace(regexp_replace(CASE WHEN Modelo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Modelo END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS modelo,
         upper(replace(regexp_replace(CASE WHEN Placa IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Placa END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS placa
  FROM cargas_carro)
SELECT marca, DATE '2022-06-15' AS data_criacao, min(_ord) + 1 AS id_carro_marca FROM cars GROUP BY marca
) t
UNION ALL
SELECT 'dim_carros_modelos' AS tabela, count(*) AS linhas, CAST(sum(id_carro_modelo) AS BIGINT) AS soma_chave
FROM (
WITH cars AS (
  SELECT _ord, ID,
         upper(replace(regexp_replace(CASE WHEN Marca IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Marca END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS marca,
         upper(replace(regexp_replace(CASE WHEN Modelo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Modelo END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS modelo,
         upper(replace(regexp_replace(CASE WHEN Placa IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Placa END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS placa
  FROM cargas_carro)
SELECT modelo, DATE '2022-06-15' AS data_criacao, min(_ord) + 1 AS id_carro_modelo FROM cars GROUP BY modelo
) t
UNION ALL
SELECT 'dim_clientes' AS tabela, count(*) AS linhas, CAST(sum(id_cliente) AS BIGINT) AS soma_chave
FROM (
SELECT DISTINCT CodCliente AS id_cliente, replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(replace(upper(replace(regexp_replace(CASE WHEN Nome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Nome END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')), chr(39), '')), 'Æ', 'AE'), 'Ø', 'O'), 'Ð', 'D'), 'Þ', 'TH'), '´', chr(39)), 'ª', 'a'), 'º', 'o'), 'ẞ', 'SS'), 'Μ', 'M') AS nome, CASE WHEN CPF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CPF END AS cpf,
       DATE '2022-06-15' AS data_criacao
FROM cargas_cliente
) t
UNION ALL
SELECT 'dim_cidades' AS tabela, count(*) AS linhas, CAST(sum(id_cidade) AS BIGINT) AS soma_chave
FROM (
WITH claims AS (
  SELECT _ord, CodSinistro, DataSinistro, Carro_CodCarro,
         upper(replace(regexp_replace(CASE WHEN Local_Sinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Local_Sinistro END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')) AS cidade
  FROM cargas_sinistro)
SELECT cidade, DATE '2022-06-15' AS data_criacao, min(_ord) + 1 AS id_cidade FROM claims GROUP BY cidade
) t
UNION ALL
SELECT 'dim_calendario' AS tabela, count(*) AS linhas, CAST(sum(id_calendario) AS BIGINT) AS soma_chave
FROM (
WITH c AS (SELECT CAST(d AS DATE) AS data FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))
SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(data)] AS nome_dia_semana, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes, CAST(strftime(data, '%Y%m%d') AS INTEGER) AS id_calendario FROM c
) t

-- Nulls, NA tokens, padded text and distinct values of every raw column.
SELECT 'cargas_carro' AS tabela, '_ord' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE _ord IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT _ord) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'ID' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE ID IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT ID) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'Marca' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Marca IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Marca IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Marca, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Marca) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'Modelo' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Modelo IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Modelo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Modelo, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Modelo) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'Chassi' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Chassi IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Chassi IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Chassi, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Chassi) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'Placa' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Placa IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Placa IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Placa, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Placa) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_carro' AS tabela, 'Cor' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Cor IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Cor IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Cor, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Cor) AS distintos FROM cargas_carro
UNION ALL
SELECT 'cargas_cliente' AS tabela, 'CodCliente' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE CodCliente IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT CodCliente) AS distintos FROM cargas_cliente
UNION ALL
SELECT 'cargas_cliente' AS tabela, 'Nome' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Nome IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Nome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Nome, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Nome) AS distintos FROM cargas_cliente
UNION ALL
SELECT 'cargas_cliente' AS tabela, 'CPF' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE CPF IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE CPF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(CPF, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT CPF) AS distintos FROM cargas_cliente
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'CodApolice' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE CodApolice IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT CodApolice) AS distintos FROM cargas_apolice
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'DataInicioVigencia' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE DataInicioVigencia IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE DataInicioVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(DataInicioVigencia, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT DataInicioVigencia) AS distintos FROM cargas_apolice
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'DataFimVigencia' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE DataFimVigencia IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(DataFimVigencia, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT DataFimVigencia) AS distintos FROM cargas_apolice
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'Cliente_CodCliente' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Cliente_CodCliente IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT Cliente_CodCliente) AS distintos FROM cargas_apolice
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'Carro_CodCarro' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Carro_CodCarro IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT Carro_CodCarro) AS distintos FROM cargas_apolice
UNION ALL
SELECT 'cargas_sinistro' AS tabela, '_ord' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE _ord IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT _ord) AS distintos FROM cargas_sinistro
UNION ALL
SELECT 'cargas_sinistro' AS tabela, 'CodSinistro' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE CodSinistro IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT CodSinistro) AS distintos FROM cargas_sinistro
UNION ALL
SELECT 'cargas_sinistro' AS tabela, 'DataSinistro' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE DataSinistro IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE DataSinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(DataSinistro, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT DataSinistro) AS distintos FROM cargas_sinistro
UNION ALL
SELECT 'cargas_sinistro' AS tabela, 'Local_Sinistro' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Local_Sinistro IS NULL) AS nulos,
       CAST(count(*) FILTER (WHERE Local_Sinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS na_tokens, CAST(count(*) FILTER (WHERE regexp_matches(Local_Sinistro, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS com_espaco, count(DISTINCT Local_Sinistro) AS distintos FROM cargas_sinistro
UNION ALL
SELECT 'cargas_sinistro' AS tabela, 'Carro_CodCarro' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE Carro_CodCarro IS NULL) AS nulos,
       CAST(0 AS BIGINT) AS na_tokens, CAST(0 AS BIGINT) AS com_espaco, count(DISTINCT Carro_CodCarro) AS distintos FROM cargas_sinistro

-- Present, invalid and missing date texts per column.
SELECT 'cargas_sinistro' AS tabela, 'DataSinistro' AS coluna, count(CASE WHEN DataSinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataSinistro END) AS valores,
       count(*) FILTER (WHERE CASE WHEN DataSinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataSinistro END IS NOT NULL AND NOT (regexp_full_match(DataSinistro, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(DataSinistro, '%d/%m/%Y') IS NOT NULL)) AS invalidos,
       count(*) FILTER (WHERE CASE WHEN DataSinistro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataSinistro END IS NULL) AS nulos
FROM cargas_sinistro
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'DataInicioVigencia' AS coluna, count(CASE WHEN DataInicioVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataInicioVigencia END) AS valores,
       count(*) FILTER (WHERE CASE WHEN DataInicioVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataInicioVigencia END IS NOT NULL AND NOT (regexp_full_match(DataInicioVigencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(DataInicioVigencia, '%d/%m/%Y') IS NOT NULL)) AS invalidos,
       count(*) FILTER (WHERE CASE WHEN DataInicioVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataInicioVigencia END IS NULL) AS nulos
FROM cargas_apolice
UNION ALL
SELECT 'cargas_apolice' AS tabela, 'DataFimVigencia' AS coluna, count(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END) AS valores,
       count(*) FILTER (WHERE CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END IS NOT NULL AND NOT (regexp_full_match(DataFimVigencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(DataFimVigencia, '%d/%m/%Y') IS NOT NULL)) AS invalidos,
       count(*) FILTER (WHERE CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END IS NULL) AS nulos
FROM cargas_apolice

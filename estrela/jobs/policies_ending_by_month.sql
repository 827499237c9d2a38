-- Policies ending per calendar month, and how many had ended by the run instant.
WITH p AS (SELECT CAST(strptime(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END, '%d/%m/%Y') AS DATE) AS fim FROM cargas_apolice)
SELECT CAST(year(fim) * 100 + month(fim) AS INTEGER) AS ano_mes, count(*) AS apolices,
       CAST(sum(CASE WHEN CAST(fim AS TIMESTAMP) < TIMESTAMP '2022-06-15 12:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS vencidas
FROM p WHERE fim IS NOT NULL GROUP BY 1

-- Every policy with its end date and whether it had expired at the run instant.
WITH p AS (SELECT CodApolice, CAST(strptime(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END, '%d/%m/%Y') AS DATE) AS data_fim FROM cargas_apolice)
SELECT CodApolice, data_fim,
       CASE WHEN CAST(data_fim AS TIMESTAMP) < TIMESTAMP '2022-06-15 12:00:00' THEN 1 ELSE 0 END AS vencida
FROM p

-- The expired-policy count replayed at noon of every month end, 2014-01 to 2022-05.
WITH p AS (SELECT CAST(strptime(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END, '%d/%m/%Y') AS DATE) AS fim FROM cargas_apolice
           WHERE Cliente_CodCliente IS NOT NULL AND Carro_CodCarro IS NOT NULL),
m AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS data_corte
      FROM range(DATE '2014-01-01', DATE '2022-06-01', INTERVAL 1 MONTH) t(d))
SELECT m.data_corte, (SELECT count(*) FROM p) AS apolices,
       (SELECT count(*) FROM p WHERE CAST(p.fim AS TIMESTAMP) < CAST(m.data_corte AS TIMESTAMP) + INTERVAL 12 HOUR) AS vencidas
FROM m

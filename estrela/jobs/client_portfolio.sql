-- Per policyholder: cars insured, policies held and expired policies.
WITH pol AS (
  SELECT CodApolice, Cliente_CodCliente, Carro_CodCarro,
         CAST(strptime(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END, '%d/%m/%Y') AS DATE) AS fim
  FROM cargas_apolice),
fact AS (
SELECT Cliente_CodCliente AS sk_cliente, Carro_CodCarro AS sk_carro,
       count(CodApolice) AS qtde_apolices,
       CAST(sum(CASE WHEN CAST(fim AS TIMESTAMP) < TIMESTAMP '2022-06-15 12:00:00' THEN 1 ELSE 0 END) AS BIGINT)
         AS qtde_apolices_vigentes,
       row_number() OVER (ORDER BY Cliente_CodCliente, Carro_CodCarro) AS id_apolice
FROM pol
WHERE Cliente_CodCliente IS NOT NULL AND Carro_CodCarro IS NOT NULL
GROUP BY Cliente_CodCliente, Carro_CodCarro)
SELECT sk_cliente, count(*) AS carros, CAST(sum(qtde_apolices) AS BIGINT) AS apolices,
       CAST(sum(qtde_apolices_vigentes) AS BIGINT) AS vencidas
FROM fact GROUP BY sk_cliente

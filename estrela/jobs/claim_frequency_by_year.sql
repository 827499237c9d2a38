-- Distinct claims per exposure-year of earned cover, per calendar year.
WITH cover AS (
  SELECT DISTINCT CodApolice, DataInicioVigencia, DataFimVigencia, Cliente_CodCliente, Carro_CodCarro,
         CAST(strptime(CASE WHEN DataInicioVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataInicioVigencia END, '%d/%m/%Y') AS DATE) AS inicio,
         least(coalesce(CAST(strptime(CASE WHEN DataFimVigencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DataFimVigencia END, '%d/%m/%Y') AS DATE), DATE '2022-06-15'), DATE '2022-06-15') AS fim_ganho
  FROM cargas_apolice),
earned AS (SELECT inicio, fim_ganho FROM cover WHERE inicio IS NOT NULL AND fim_ganho >= inicio),
years AS (SELECT inicio, fim_ganho, unnest(range(year(inicio), year(fim_ganho) + 1)) AS ano FROM earned),
exposure AS (
  SELECT CAST(ano AS INTEGER) AS ano, count(*) AS apolices,
         CAST(sum(datediff('day', greatest(inicio, make_date(ano, 1, 1)), least(fim_ganho, make_date(ano, 12, 31))) + 1) AS BIGINT) AS dias_cobertura
  FROM years GROUP BY 1),
claims AS (
  SELECT CAST(year(strptime(DataSinistro, '%d/%m/%Y')) AS INTEGER) AS ano, count(DISTINCT CodSinistro) AS sinistros
  FROM cargas_sinistro WHERE CodSinistro IS NOT NULL GROUP BY 1)
SELECT coalesce(c.ano, e.ano) AS ano, coalesce(c.sinistros, 0) AS sinistros,
       CAST(coalesce(e.dias_cobertura, 0) AS BIGINT) AS dias_cobertura,
       CASE WHEN e.dias_cobertura > 0 THEN coalesce(c.sinistros, 0) / (e.dias_cobertura / 365.25) END AS frequencia
FROM claims c FULL OUTER JOIN exposure e ON c.ano = e.ano

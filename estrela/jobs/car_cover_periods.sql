-- The unbroken periods of cover of each car, found from the days on which one begins.
WITH rows AS (
  SELECT DISTINCT Carro_CodCarro AS id_carro, CodApolice, Cliente_CodCliente,
         CAST(strptime(DataInicioVigencia, '%d/%m/%Y') AS DATE) AS inicio,
         coalesce(CAST(strptime(DataFimVigencia, '%d/%m/%Y') AS DATE), DATE '9999-12-31') AS fim
  FROM (SELECT * FROM cargas_apolice UNION ALL SELECT * FROM cargas2_apolice)
  WHERE Carro_CodCarro IS NOT NULL AND DataInicioVigencia IS NOT NULL),
policies AS (SELECT * FROM rows WHERE fim > inicio),
begun AS (
  SELECT DISTINCT p.id_carro, p.inicio FROM policies p
  WHERE NOT EXISTS (SELECT 1 FROM policies q WHERE q.id_carro = p.id_carro AND q.inicio < p.inicio AND q.fim >= p.inicio)),
spans AS (SELECT *, lead(inicio) OVER (PARTITION BY id_carro ORDER BY inicio) AS following FROM begun),
periods AS (
  SELECT s.id_carro, s.inicio, max(p.fim) AS fim, count(DISTINCT p.CodApolice) AS apolices,
         count(DISTINCT p.Cliente_CodCliente) AS titulares
  FROM spans s JOIN policies p ON p.id_carro = s.id_carro AND p.inicio >= s.inicio
    AND (s.following IS NULL OR p.inicio < s.following)
  GROUP BY s.id_carro, s.inicio)
SELECT id_carro, inicio, nullif(fim, DATE '9999-12-31') AS fim, apolices, titulares,
       CAST(inicio - lag(fim) OVER (PARTITION BY id_carro ORDER BY inicio) AS INTEGER) AS dias_sem_cobertura
FROM periods

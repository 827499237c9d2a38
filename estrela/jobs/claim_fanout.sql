-- Per claim: matching car rows, distinct holders and the keyed rows it yields.
WITH k AS (SELECT ID, count(*) AS n FROM cargas_carro GROUP BY ID),
h AS (SELECT Carro_CodCarro, count(*) AS n FROM (SELECT DISTINCT Cliente_CodCliente, Carro_CodCarro FROM cargas_apolice) GROUP BY Carro_CodCarro),
r AS (SELECT s._ord, s.CodSinistro, coalesce(k.n, 0) AS carros, coalesce(h.n, 0) AS titulares
      FROM cargas_sinistro s
      LEFT JOIN k ON s.Carro_CodCarro IS NOT DISTINCT FROM k.ID
      LEFT JOIN h ON s.Carro_CodCarro IS NOT DISTINCT FROM h.Carro_CodCarro)
SELECT _ord, CodSinistro, carros, titulares, greatest(carros, 1) * greatest(titulares, 1) AS linhas FROM r

-- Cars no policy ever covered, with their claim rows.
SELECT c.id_carro, (SELECT count(*) FROM cargas_sinistro s WHERE s.Carro_CodCarro = c.id_carro) AS sinistros
FROM (SELECT DISTINCT ID AS id_carro FROM cargas_carro) c
WHERE NOT EXISTS (SELECT 1 FROM cargas_apolice p WHERE p.Carro_CodCarro = c.id_carro)

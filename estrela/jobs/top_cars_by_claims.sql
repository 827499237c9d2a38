-- The ten cars with most claim rows; ties by the smaller id.
WITH t AS (SELECT Carro_CodCarro AS id_carro, count(*) AS sinistros FROM cargas_sinistro
           WHERE Carro_CodCarro IS NOT NULL GROUP BY Carro_CodCarro)
SELECT CAST(row_number() OVER (ORDER BY sinistros DESC, id_carro) AS INTEGER) AS posicao, id_carro, sinistros
FROM t ORDER BY posicao LIMIT 10

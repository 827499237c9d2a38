-- Every claim with each client who ever insured its car.
WITH h AS (SELECT DISTINCT Cliente_CodCliente, Carro_CodCarro FROM cargas_apolice)
SELECT s._ord, s.CodSinistro, s.Carro_CodCarro, h.Cliente_CodCliente AS sk_cliente
FROM cargas_sinistro s LEFT JOIN h ON s.Carro_CodCarro IS NOT DISTINCT FROM h.Carro_CodCarro

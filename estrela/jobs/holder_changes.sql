-- Cars insured by two or more distinct clients.
SELECT Carro_CodCarro AS id_carro, count(DISTINCT Cliente_CodCliente) AS titulares, count(*) AS apolices
FROM cargas_apolice WHERE Cliente_CodCliente IS NOT NULL AND Carro_CodCarro IS NOT NULL
GROUP BY Carro_CodCarro HAVING count(DISTINCT Cliente_CodCliente) >= 2

-- Claims whose car is null or absent from the cars extract.
SELECT _ord, CodSinistro, Carro_CodCarro, 'sem_carro' AS motivo FROM cargas_sinistro WHERE Carro_CodCarro IS NULL
UNION ALL
SELECT _ord, CodSinistro, Carro_CodCarro, 'carro_desconhecido' FROM cargas_sinistro s
WHERE Carro_CodCarro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cargas_carro c WHERE c.ID = s.Carro_CodCarro)

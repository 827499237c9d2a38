-- The claims extract unchanged.
SELECT _ord, CodSinistro, DataSinistro, Local_Sinistro, Carro_CodCarro FROM cargas_sinistro

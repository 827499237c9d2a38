-- Repeated records per extract, ignoring file position.
SELECT 'cargas_carro' AS tabela, (SELECT count(*) FROM cargas_carro) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT ID, Marca, Modelo, Chassi, Placa, Cor FROM cargas_carro)) AS distintas,
       (SELECT count(*) FROM cargas_carro) - (SELECT count(*) FROM (SELECT DISTINCT ID, Marca, Modelo, Chassi, Placa, Cor FROM cargas_carro)) AS repetidas
UNION ALL
SELECT 'cargas_cliente' AS tabela, (SELECT count(*) FROM cargas_cliente) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT CodCliente, Nome, CPF FROM cargas_cliente)) AS distintas,
       (SELECT count(*) FROM cargas_cliente) - (SELECT count(*) FROM (SELECT DISTINCT CodCliente, Nome, CPF FROM cargas_cliente)) AS repetidas
UNION ALL
SELECT 'cargas_apolice' AS tabela, (SELECT count(*) FROM cargas_apolice) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT CodApolice, DataInicioVigencia, DataFimVigencia, Cliente_CodCliente, Carro_CodCarro FROM cargas_apolice)) AS distintas,
       (SELECT count(*) FROM cargas_apolice) - (SELECT count(*) FROM (SELECT DISTINCT CodApolice, DataInicioVigencia, DataFimVigencia, Cliente_CodCliente, Carro_CodCarro FROM cargas_apolice)) AS repetidas
UNION ALL
SELECT 'cargas_sinistro' AS tabela, (SELECT count(*) FROM cargas_sinistro) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT CodSinistro, DataSinistro, Local_Sinistro, Carro_CodCarro FROM cargas_sinistro)) AS distintas,
       (SELECT count(*) FROM cargas_sinistro) - (SELECT count(*) FROM (SELECT DISTINCT CodSinistro, DataSinistro, Local_Sinistro, Carro_CodCarro FROM cargas_sinistro)) AS repetidas

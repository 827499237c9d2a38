-- Every claim's date with its yyyyMMdd key, parts and Portuguese names.
WITH c AS (SELECT _ord, CAST(strptime(DataSinistro, '%d/%m/%Y') AS DATE) AS data FROM cargas_sinistro)
SELECT _ord, data, CAST(strftime(data, '%Y%m%d') AS INTEGER) AS id_data,
       CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(data)] AS nome_dia_semana, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes
FROM c

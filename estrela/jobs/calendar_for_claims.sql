-- Calendar from the earliest to the latest claim date.
WITH b AS (SELECT min(CAST(strptime(DataSinistro, '%d/%m/%Y') AS DATE)) AS lo,
                  max(CAST(strptime(DataSinistro, '%d/%m/%Y') AS DATE)) AS hi FROM cargas_sinistro),
c AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS data FROM b)
SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(data)] AS nome_dia_semana, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes, CAST(strftime(data, '%Y%m%d') AS INTEGER) AS id_calendario FROM c

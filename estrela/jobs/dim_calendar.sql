-- Calendar dimension: every day of 2000-2030.
WITH c AS (SELECT CAST(d AS DATE) AS data FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))
SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       ['seg', 'ter', 'qua', 'qui', 'sex', 'sab', 'dom'][isodow(data)] AS nome_dia_semana, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes, CAST(strftime(data, '%Y%m%d') AS INTEGER) AS id_calendario FROM c

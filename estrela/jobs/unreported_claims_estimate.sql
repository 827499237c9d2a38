-- Known claims per year, and how many there will be once the late ones are reported.
WITH latest AS (
  SELECT min(_ord) AS _ord, CAST(strptime(DataSinistro, '%d/%m/%Y') AS DATE) AS data
  FROM cargas2_sinistro GROUP BY CodSinistro, DataSinistro, Local_Sinistro, Carro_CodCarro),
earlier AS (
  SELECT CAST(strptime(DataSinistro, '%d/%m/%Y') AS DATE) AS data
  FROM cargas_sinistro GROUP BY CodSinistro, DataSinistro, Local_Sinistro, Carro_CodCarro),
delays AS (SELECT max(data) OVER (ORDER BY _ord) - data AS days FROM latest),
shares AS (
  SELECT days, sum(count(*)) OVER (ORDER BY days) / (SELECT count(*) FROM delays) AS share FROM delays GROUP BY days),
ages AS (
  SELECT year(data) AS ano, greatest((SELECT max(data) FROM latest) - data, 0) AS days
  FROM (SELECT data FROM latest UNION ALL SELECT data FROM earlier)),
weighed AS (SELECT a.ano, 1 / s.share AS weight FROM ages a ASOF JOIN shares s ON a.days >= s.days)
SELECT CAST(ano AS INTEGER) AS ano, count(*) AS conhecidos, round(sum(weight), 4) AS total_estimado,
       round(sum(weight) - count(*), 4) AS a_comunicar
FROM weighed GROUP BY ano

-- Every client row with the name folded to upper-case ASCII and the tax id as text.
SELECT CodCliente, replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(replace(upper(replace(regexp_replace(CASE WHEN Nome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Nome END, '^[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ß', 'SS')), chr(39), '')), 'Æ', 'AE'), 'Ø', 'O'), 'Ð', 'D'), 'Þ', 'TH'), '´', chr(39)), 'ª', 'a'), 'º', 'o'), 'ẞ', 'SS'), 'Μ', 'M') AS nome, CASE WHEN CPF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CPF END AS cpf FROM cargas_cliente

WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
measures AS (
    SELECT tema, codigo_ibge, ano, mes, unidade, 'valor' AS medida, transferencia.valor AS quantia
    FROM reports WHERE tema = 'transferencia'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'admissoes' AS medida, emprego.admissoes AS quantia
    FROM reports WHERE tema = 'emprego'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'desligamentos' AS medida, emprego.desligamentos AS quantia
    FROM reports WHERE tema = 'emprego'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'homicidios' AS medida, seguranca.homicidios AS quantia
    FROM reports WHERE tema = 'seguranca'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'roubos' AS medida, seguranca.roubos AS quantia
    FROM reports WHERE tema = 'seguranca'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'furtos' AS medida, seguranca.furtos AS quantia
    FROM reports WHERE tema = 'seguranca'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'nascidos_vivos' AS medida, vitais.nascidos_vivos AS quantia
    FROM reports WHERE tema = 'vitais'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'obitos_geral' AS medida, vitais.obitos_geral AS quantia
    FROM reports WHERE tema = 'vitais'
    UNION ALL
    SELECT tema, codigo_ibge, ano, mes, unidade, 'obitos_infantis' AS medida, vitais.obitos_infantis AS quantia
    FROM reports WHERE tema = 'vitais'
)
SELECT tema, codigo_ibge, ano, yearly.unidade, medida, yearly.quantia::DECIMAL(25, 2) AS anual,
    sum(monthly.quantia)::DECIMAL(25, 2) AS soma_dos_meses, count(monthly.quantia) AS meses
FROM measures AS yearly JOIN measures AS monthly USING (tema, codigo_ibge, ano, medida)
WHERE yearly.mes IS NULL AND monthly.mes IS NOT NULL AND yearly.unidade IS NOT DISTINCT FROM monthly.unidade
GROUP BY ALL
HAVING anual <> soma_dos_meses

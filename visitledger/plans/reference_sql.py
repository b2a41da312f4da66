"""Reference SQL of the named queries, for DuckDB.

Each constant states, independently of the Spark code, what its query
returns over the deployment's tables registered as views under their own
names (``visit_feed``, ``customer_segments``, ``insurer_map``,
``stored_visits``). Tests run both and compare. Queries whose output is
partly open (new surrogate ids, approximate answers, free-text notes) or
that parse raw file bytes have no constant here; their tests use exact
round trips or brute-force versions instead.
"""

from __future__ import annotations

# Unicode white space as an RE2 class: the characters of Python's
# str.isspace(), as in visitledger.functions.text.WHITESPACE.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

RUN_TIME = "TIMESTAMP '2027-06-01 00:00:00'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _iso(y: str, m: str, d: str) -> str:
    return f"CASE WHEN {y} = '0000' THEN NULL ELSE try_cast({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END"


def loader_date(s: str) -> str:
    """y-M-d, d/M/y or y/M/d, wholly, with a real calendar date."""
    return f"""CASE
        WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN {_iso(f"split_part({s}, '-', 1)", f"split_part({s}, '-', 2)", f"split_part({s}, '-', 3)")}
        WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN {_iso(f"split_part({s}, '/', 3)", f"split_part({s}, '/', 2)", f"split_part({s}, '/', 1)")}
        WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
            THEN {_iso(f"split_part({s}, '/', 1)", f"split_part({s}, '/', 2)", f"split_part({s}, '/', 3)")}
    END"""


def report_date(s: str) -> str:
    """The loader layouts or yyyy-MM-dd HH:mm:ss, over stripped text."""
    return f"""CASE
        WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CASE WHEN left({s}, 4) = '0000' THEN NULL ELSE CAST(try_cast({s} AS TIMESTAMP) AS DATE) END
        ELSE {loader_date(s)}
    END"""


def report_number(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({s} AS DECIMAL(18,4)) END"


SCI = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def loader_number(x: str) -> str:
    t = strip(f"replace({x}, ',', '.')")
    return f"coalesce(CASE WHEN regexp_full_match({t}, '{SCI}') THEN try_cast({t} AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4)))"


def loader_integer(x: str) -> str:
    t = strip(f"replace({x}, ',', '.')")
    wide = f"CASE WHEN regexp_full_match({t}, '{SCI}') THEN try_cast({t} AS DECIMAL(38,10)) END"
    return f"coalesce(try_cast(trunc({wide}) AS INTEGER), 0)"


def default_text(x: str, default: str) -> str:
    return strip(f"coalesce(nullif({x}, ''), '{default}')")


# ---------------------------------------------------------------- report cleaning

_PARSED = f"""
parsed AS (
    SELECT *,
        {report_date('_d')} AS _date,
        {report_number('_qs')} AS _qn,
        {report_number('_ps')} AS _pn,
        {report_number('_rs')} AS _rn
    FROM (
        SELECT *, {strip('Data')} AS _d, {strip('Qtde')} AS _qs,
               {strip('PrecoUnitario')} AS _ps, {strip('Receita')} AS _rs
        FROM visit_feed
    )
)"""

_CLEAN = f"""{_PARSED},
clean AS (
    SELECT file_name, line_no, source, received_at, _date AS Data,
        {strip('ClienteId')} AS ClienteId, {strip('Operadora')} AS Operadora,
        {strip('Procedimento')} AS Procedimento, {strip('Categoria')} AS Categoria,
        _q AS Qtde, _p AS PrecoUnitario, {strip('UF')} AS UF,
        coalesce(_rn, CAST(coalesce(_q, 0) * coalesce(_p, 0) AS DECIMAL(18,4))) AS Receita,
        Obs
    FROM (
        SELECT *,
            CASE WHEN _qn < 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE _qn END AS _q,
            CASE WHEN _pn < 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE _pn END AS _p
        FROM parsed
    )
    WHERE _date IS NOT NULL
)"""

CLEAN_REPORT_PROFILE = f"WITH {_CLEAN} SELECT * FROM clean"

DROP_INVALID_DATES = f"WITH {_PARSED} SELECT file_name, line_no, _date AS Data FROM parsed WHERE _date IS NOT NULL"

COERCE_NUMERIC = f"""WITH {_PARSED}
SELECT file_name, line_no, _qn AS Qtde, _pn AS PrecoUnitario, _rn AS Receita FROM parsed"""

CLAMP_NEGATIVES = f"""WITH {_PARSED}
SELECT file_name, line_no,
    CASE WHEN _qn < 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE _qn END AS Qtde,
    CASE WHEN _pn < 0 THEN CAST(0 AS DECIMAL(18,4)) ELSE _pn END AS PrecoUnitario,
    _rn AS Receita
FROM parsed"""

IMPUTE_REVENUE = f"""WITH c AS ({CLAMP_NEGATIVES})
SELECT file_name, line_no, Qtde, PrecoUnitario,
    coalesce(Receita, CAST(coalesce(Qtde, 0) * coalesce(PrecoUnitario, 0) AS DECIMAL(18,4))) AS Receita
FROM c"""

TRIM_STRINGS = f"""SELECT file_name, line_no, {strip('ClienteId')} AS ClienteId, {strip('Operadora')} AS Operadora,
    {strip('Procedimento')} AS Procedimento, {strip('Categoria')} AS Categoria, {strip('UF')} AS UF
FROM visit_feed"""

# ---------------------------------------------------------------- loader cleaning

PARSE_DATES_MULTI_FORMAT = f"""SELECT file_name, line_no, Data FROM (
    SELECT file_name, line_no, {loader_date('Data')} AS Data FROM visit_feed
) WHERE Data IS NOT NULL"""

PARSE_DECIMAL_COMMA = f"""SELECT file_name, line_no, {loader_integer('Qtde')} AS Qtde,
    {loader_number('PrecoUnitario')} AS PrecoUnitario, {loader_number('Receita')} AS Receita
FROM visit_feed"""

DEFAULT_STRINGS = f"""SELECT file_name, line_no, {default_text('ClienteId', '')} AS ClienteId,
    {default_text('Operadora', 'N/A')} AS Operadora, {default_text('Procedimento', 'N/A')} AS Procedimento,
    {default_text('Categoria', 'N/A')} AS Categoria
FROM visit_feed"""

_NORMALIZED = f"""
normalized AS (
    SELECT file_name, line_no, source, received_at, Data, ClienteId, Operadora, Procedimento, Categoria, Qtde, PrecoUnitario,
        CASE WHEN _raw_r IS NULL OR _raw_r IN ('', 'NA')
             THEN CAST(Qtde * PrecoUnitario AS DECIMAL(18,4)) ELSE _parsed_r END AS Receita
    FROM (
        SELECT file_name, line_no, source, received_at, {loader_date('Data')} AS Data,
            {default_text('ClienteId', '')} AS ClienteId, {default_text('Operadora', 'N/A')} AS Operadora,
            {default_text('Procedimento', 'N/A')} AS Procedimento, {default_text('Categoria', 'N/A')} AS Categoria,
            greatest({loader_integer('Qtde')}, 0) AS Qtde,
            greatest({loader_number('PrecoUnitario')}, CAST(0 AS DECIMAL(18,4))) AS PrecoUnitario,
            Receita AS _raw_r, {loader_number('Receita')} AS _parsed_r
        FROM visit_feed
    )
    WHERE Data IS NOT NULL
)"""

NORMALIZE_FOR_LOAD = f"""WITH {_NORMALIZED}
SELECT file_name, line_no, Data, ClienteId, Operadora, Procedimento, Categoria, Qtde, PrecoUnitario, Receita
FROM normalized"""

_STAGED = f"""{_NORMALIZED},
staged AS (
    SELECT file_name, line_no, source, received_at, Data, ClienteId, Operadora, Procedimento, Categoria,
        CAST(trunc(coalesce(Qtde, 0)) AS INTEGER) AS Qtde,
        CAST(coalesce(PrecoUnitario, 0) AS DECIMAL(18,2)) AS PrecoUnitario,
        CAST(coalesce(Receita, 0) AS DECIMAL(18,2)) AS Receita
    FROM normalized WHERE Data IS NOT NULL
)"""

PROJECT_FOR_STORAGE = f"""WITH {_STAGED}
SELECT file_name, line_no, Data, ClienteId, Operadora, Procedimento, Categoria, Qtde, PrecoUnitario, Receita
FROM staged"""

# ---------------------------------------------------------------- filters, dedup, detail

_RANK = "CASE source WHEN 'sigsaude' THEN 1 WHEN 'operadoras' THEN 2 ELSE 3 END"

FILTER_PERIOD = f"""WITH {_CLEAN}
SELECT file_name, line_no, Data FROM clean WHERE Data >= DATE '2023-05-01' AND Data <= DATE '2025-12-31'"""

FILTER_ALLOW_LISTS = f"""WITH {_CLEAN}
SELECT file_name, line_no, UF, Categoria FROM clean
WHERE UF IN ('SP', 'RJ', 'MG', 'PR', 'RS', 'BA') AND Categoria IN ('A', 'B', 'C')"""

FILTER_OPTIONAL_RANGE = "SELECT Id, Data FROM stored_visits WHERE Data >= DATE '2024-01-01'"

_DEDUP = f"""{_CLEAN},
kept AS (
    SELECT * FROM clean
    WHERE Data >= DATE '2023-05-01' AND Data <= DATE '2025-12-31'
      AND UF IN ('SP', 'RJ', 'MG', 'PR', 'RS', 'BA') AND Categoria IN ('A', 'B', 'C')
),
dedup AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY Data, ClienteId, Procedimento
        ORDER BY {_RANK} DESC, file_name DESC, line_no DESC) = 1
)"""

DEDUP_KEEP_LAST = f"WITH {_DEDUP} SELECT * FROM dedup"

_DIMENSION = f"""
dim AS (SELECT {strip('ClienteId')} AS ClienteId, {strip('Segmento')} AS Segmento FROM customer_segments)"""

_ENRICHED = f"""{_DEDUP}, {_DIMENSION},
enriched AS (
    SELECT v.file_name, v.line_no, v.Data, v.ClienteId, v.Operadora, v.Procedimento, v.Categoria,
        v.Qtde, v.PrecoUnitario, v.UF, v.Receita, v.Obs, d.Segmento
    FROM dedup v LEFT JOIN dim d ON v.ClienteId = d.ClienteId
)"""

ENRICH_DIMENSION = f"WITH {_ENRICHED} SELECT * FROM enriched"

_P90 = f"""{_ENRICHED},
vals AS (
    SELECT coalesce(Receita, 0) AS v, row_number() OVER (ORDER BY coalesce(Receita, 0)) - 1 AS i FROM enriched
),
cnt AS (SELECT count(*) AS n FROM vals),
pos AS (SELECT n, ((n - 1) * 9) // 10 AS lo, ((n - 1) * 9) % 10 AS tenth FROM cnt),
p90 AS (
    SELECT coalesce(
        CAST(max(CASE WHEN i = lo THEN v END)
             + (max(CASE WHEN i = lo + (CASE WHEN tenth > 0 THEN 1 ELSE 0 END) THEN v END)
                - max(CASE WHEN i = lo THEN v END)) * (CAST(tenth AS DECIMAL(4,0)) * 0.1) AS DECIMAL(38,6)),
        CAST(0 AS DECIMAL(38,6))) AS P90
    FROM vals, pos
    GROUP BY lo, tenth
    UNION ALL
    SELECT CAST(0 AS DECIMAL(38,6)) FROM cnt WHERE n = 0
)"""

PERCENTILE_THRESHOLD = f"WITH {_P90} SELECT P90 FROM p90"

_DETAIL = f"""{_P90},
detail AS (
    SELECT e.*, CASE WHEN coalesce(e.Receita, 0) >= p.P90 THEN 1 ELSE 0 END AS AltoValor
    FROM enriched e, p90 p
)"""

FLAG_HIGH_VALUE = f"""WITH {_DETAIL}
SELECT Data, ClienteId, Operadora, Procedimento, Categoria, Qtde, PrecoUnitario, UF, Receita, Obs, Segmento, AltoValor
FROM detail"""

REFRESH_ALL = FLAG_HIGH_VALUE

SCAN_SAVED_DETAIL = FLAG_HIGH_VALUE

# ---------------------------------------------------------------- reports on the detail

_CHAVE = "coalesce(ClienteId, 'N/A') || ' – ' || coalesce(Segmento, 'N/A')"


def _top(key: str, n: int) -> str:
    return f"""WITH {_DETAIL}
SELECT CAST(row_number() OVER (ORDER BY Receita DESC NULLS LAST, {key} ASC NULLS FIRST) AS INTEGER) AS posicao,
    {key}, Receita
FROM (SELECT {key}, CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita FROM detail GROUP BY {key})
ORDER BY Receita DESC NULLS LAST, {key} ASC NULLS FIRST
LIMIT {n}"""


TOP_INSURERS = _top("Operadora", 20)
TOP_PROCEDURES = _top("Procedimento", 20)

REFRESH_RANKINGS = f"""SELECT 'Operadora' AS ranking, posicao, Operadora AS chave, Receita FROM ({TOP_INSURERS})
UNION ALL
SELECT 'Procedimento' AS ranking, posicao, Procedimento AS chave, Receita FROM ({TOP_PROCEDURES})"""

TOP_SERIES = f"""WITH {_DETAIL}
SELECT CAST(row_number() OVER (ORDER BY Receita DESC, Chave) AS INTEGER) AS posicao, Chave, Receita
FROM (SELECT {_CHAVE} AS Chave, CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita FROM detail GROUP BY 1)
ORDER BY Receita DESC, Chave
LIMIT 5"""

PIVOT_MONTH_CATEGORY_INSURER = f"""WITH {_DETAIL},
k AS (SELECT strftime(Data, '%Y-%m') AS Mes, coalesce(Categoria, 'N/A') AS Categoria,
             coalesce(Operadora, 'N/A') AS Operadora, Receita FROM detail),
months AS (SELECT DISTINCT Mes FROM k),
pairs AS (SELECT DISTINCT Categoria, Operadora FROM k),
sums AS (SELECT Mes, Categoria, Operadora, sum(Receita) AS Receita FROM k GROUP BY ALL)
SELECT m.Mes, p.Categoria, p.Operadora, CAST(coalesce(s.Receita, 0) AS DECIMAL(28,4)) AS Receita
FROM months m CROSS JOIN pairs p
LEFT JOIN sums s ON s.Mes = m.Mes AND s.Categoria = p.Categoria AND s.Operadora = p.Operadora"""

PIVOT_MONTH_CUSTOMER = f"""WITH {_DETAIL},
k AS (SELECT strftime(Data, '%Y-%m') AS Mes, {_CHAVE} AS Chave, Receita FROM detail),
months AS (SELECT DISTINCT Mes FROM k),
keys AS (SELECT DISTINCT Chave FROM k),
sums AS (SELECT Mes, Chave, sum(Receita) AS Receita FROM k GROUP BY ALL)
SELECT m.Mes, c.Chave, CAST(coalesce(s.Receita, 0) AS DECIMAL(28,4)) AS Receita
FROM months m CROSS JOIN keys c LEFT JOIN sums s ON s.Mes = m.Mes AND s.Chave = c.Chave"""

DASHBOARD_SERIES = f"""WITH {_DETAIL},
k AS (SELECT strftime(Data, '%Y-%m') AS Mes, {_CHAVE} AS Chave, Receita FROM detail),
top AS (
    SELECT Chave, row_number() OVER (ORDER BY r DESC, Chave) AS pos
    FROM (SELECT Chave, sum(Receita) AS r FROM k GROUP BY Chave)
    QUALIFY pos <= 5
)
SELECT k.Mes,
    CAST(sum(k.Receita) AS DECIMAL(28,4)) AS Total,
    CASE WHEN (SELECT count(*) FROM top) >= 1 THEN CAST(sum(CASE WHEN t.pos = 1 THEN k.Receita ELSE 0 END) AS DECIMAL(28,4)) END AS S1,
    CASE WHEN (SELECT count(*) FROM top) >= 2 THEN CAST(sum(CASE WHEN t.pos = 2 THEN k.Receita ELSE 0 END) AS DECIMAL(28,4)) END AS S2,
    CASE WHEN (SELECT count(*) FROM top) >= 3 THEN CAST(sum(CASE WHEN t.pos = 3 THEN k.Receita ELSE 0 END) AS DECIMAL(28,4)) END AS S3,
    CASE WHEN (SELECT count(*) FROM top) >= 4 THEN CAST(sum(CASE WHEN t.pos = 4 THEN k.Receita ELSE 0 END) AS DECIMAL(28,4)) END AS S4,
    CASE WHEN (SELECT count(*) FROM top) >= 5 THEN CAST(sum(CASE WHEN t.pos = 5 THEN k.Receita ELSE 0 END) AS DECIMAL(28,4)) END AS S5
FROM k LEFT JOIN top t ON k.Chave = t.Chave
GROUP BY k.Mes"""

REFRESH_DASHBOARD = DASHBOARD_SERIES

DASHBOARD_SERIES_BY = f"""WITH {_DETAIL},
k AS (SELECT strftime(Data, '%Y-%m') AS Mes, {_CHAVE} AS serie, Receita FROM detail),
totals AS (SELECT Mes, CAST(sum(Receita) AS DECIMAL(28,4)) AS Total FROM k GROUP BY Mes),
top AS (
    SELECT serie, CAST(row_number() OVER (ORDER BY r DESC, serie) AS INTEGER) AS posicao
    FROM (SELECT serie, sum(Receita) AS r FROM k GROUP BY serie)
    QUALIFY posicao <= 10
),
sums AS (SELECT Mes, serie, sum(Receita) AS Receita FROM k GROUP BY ALL)
SELECT t0.Mes, top.posicao, top.serie, CAST(coalesce(s.Receita, 0) AS DECIMAL(28,4)) AS Receita, t0.Total
FROM totals t0 CROSS JOIN top
LEFT JOIN sums s ON s.Mes = t0.Mes AND s.serie = top.serie"""

SEGMENT_REVENUE_SHARE = f"""WITH {_DETAIL},
s AS (SELECT strftime(Data, '%Y-%m') AS Mes, coalesce(Segmento, 'N/A') AS Segmento,
             CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita FROM detail GROUP BY ALL)
SELECT Mes, Segmento, Receita,
    CASE WHEN sum(Receita) OVER (PARTITION BY Mes) = 0 THEN NULL
         ELSE CAST(Receita AS DOUBLE) / CAST(sum(Receita) OVER (PARTITION BY Mes) AS DOUBLE) END AS share
FROM s"""

MONTHLY_REVENUE_BY_SEGMENT_AND_STATE = f"""WITH {_DETAIL}
SELECT strftime(Data, '%Y-%m') AS Mes, coalesce(Segmento, 'N/A') AS Segmento, coalesce(UF, 'N/A') AS UF,
    CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita, CAST(count(*) AS BIGINT) AS linhas
FROM detail GROUP BY ALL"""

CUSTOMER_REVENUE_HISTORY = f"""WITH {_DETAIL}
SELECT {_CHAVE} AS Chave, CAST(year(Data) AS INTEGER) AS Ano,
    CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita, CAST(count(*) AS BIGINT) AS linhas,
    strftime(min(min(Data)) OVER (PARTITION BY {_CHAVE}), '%Y-%m') AS PrimeiroMes,
    strftime(max(max(Data)) OVER (PARTITION BY {_CHAVE}), '%Y-%m') AS UltimoMes
FROM detail GROUP BY 1, 2"""

REVENUE_SUBTOTALS = f"""WITH {_DETAIL}
SELECT Mes, Segmento, UF, CAST(grouping(Mes, Segmento, UF) AS INTEGER) AS nivel,
    CAST(sum(Receita) AS DECIMAL(28,4)) AS Receita, CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(DISTINCT ClienteId) AS BIGINT) AS clientes
FROM (SELECT strftime(Data, '%Y-%m') AS Mes, Segmento, UF, Receita, ClienteId FROM detail)
GROUP BY CUBE (Mes, Segmento, UF)"""

# ---------------------------------------------------------------- stored fact

CARE_EPISODES = """WITH marked AS (
    SELECT *, CASE WHEN Data - lag(Data) OVER (PARTITION BY ClienteId ORDER BY Data) <= 30 THEN 0 ELSE 1 END AS begins
    FROM stored_visits WHERE Data IS NOT NULL AND ClienteId IS NOT NULL
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY ClienteId ORDER BY Data ROWS UNBOUNDED PRECEDING) AS episodio FROM marked
),
episodes AS (
    SELECT ClienteId, CAST(episodio AS INTEGER) AS episodio, min(Data) AS inicio, max(Data) AS fim,
        count(*) AS visitas, count(DISTINCT Procedimento) AS procedimentos,
        CAST(coalesce(sum(Receita), 0) AS DECIMAL(28,2)) AS Receita
    FROM numbered GROUP BY ClienteId, episodio
)
SELECT *, CAST(inicio - lag(fim) OVER (PARTITION BY ClienteId ORDER BY episodio) AS INTEGER) AS intervalo FROM episodes"""

_RANGE = "Data >= DATE '2024-01-01'"

KPI_SUMMARY = """SELECT CAST(count(*) AS BIGINT) AS Linhas, CAST(sum(Receita) AS DECIMAL(28,2)) AS ReceitaTotal,
    min(Data) AS MinData, max(Data) AS MaxData
FROM stored_visits"""


def _kpi_top(key: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY Receita DESC NULLS LAST, {key} ASC NULLS FIRST) AS INTEGER) AS posicao,
    {key}, Receita
FROM (SELECT {key}, CAST(sum(Receita) AS DECIMAL(28,2)) AS Receita FROM stored_visits GROUP BY {key})
ORDER BY Receita DESC NULLS LAST, {key} ASC NULLS FIRST
LIMIT 5"""


KPI_TOP_INSURERS = _kpi_top("Operadora")
KPI_TOP_PROCEDURES = _kpi_top("Procedimento")

MONTHLY_REVENUE = """SELECT date_trunc('month', Data)::DATE AS Mes, CAST(sum(Receita) AS DECIMAL(28,2)) AS ReceitaTotal
FROM stored_visits GROUP BY 1"""

INSURER_MONTHLY_REVENUE = """SELECT date_trunc('month', Data)::DATE AS Mes, Operadora,
    CAST(sum(Receita) AS DECIMAL(28,2)) AS ReceitaTotal, CAST(count(*) AS BIGINT) AS linhas
FROM stored_visits GROUP BY 1, 2"""

# ---------------------------------------------------------------- quality

QUALITY_COUNTERS = f"""WITH {_PARSED}
SELECT CAST(count(*) AS BIGINT) AS Registros_importados,
    CAST(count(*) FILTER (WHERE _date IS NULL) AS BIGINT) AS Descartes_data_invalida,
    CAST(count(*) FILTER (WHERE _date IS NOT NULL AND _qn < 0) AS BIGINT) AS Negativos_Qtde_zerados,
    CAST(count(*) FILTER (WHERE _date IS NOT NULL AND _pn < 0) AS BIGINT) AS Negativos_Preco_zerados
FROM parsed"""

REJECT_INVALID_ROWS = f"""WITH {_PARSED}
SELECT file_name, line_no, source, received_at, Data, ClienteId, Operadora, Procedimento, Categoria,
    Qtde, PrecoUnitario, UF, Receita, Obs,
    CASE WHEN Data IS NULL OR {strip('Data')} = '' THEN 'data_ausente' ELSE 'data_invalida' END AS motivo
FROM parsed WHERE _date IS NULL"""

FILE_QUALITY_SUMMARY = f"""WITH {_PARSED}
SELECT file_name, min(source) AS source, min(received_at) AS received_at,
    CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(*) FILTER (WHERE _date IS NULL) AS BIGINT) AS datas_invalidas,
    CAST(count(*) FILTER (WHERE _date IS NOT NULL AND _qn < 0) AS BIGINT) AS qtde_negativa,
    CAST(count(*) FILTER (WHERE _date IS NOT NULL AND _pn < 0) AS BIGINT) AS preco_negativo,
    CAST(count(*) FILTER (WHERE Receita IS NULL OR _rs = '') AS BIGINT) AS receita_ausente
FROM parsed GROUP BY file_name"""

LATE_ARRIVAL_REPORT = f"""WITH {_CLEAN}
SELECT strftime(timezone('UTC', received_at), '%Y-%m') AS Mes,
    CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - Data > 30) AS BIGINT) AS atrasadas,
    CAST(max(CAST(timezone('UTC', received_at) AS DATE) - Data) AS INTEGER) AS atraso_max
FROM clean GROUP BY 1"""

SCAN_DIMENSION = f"WITH {_DIMENSION} SELECT * FROM dim"

DIMENSION_DUPLICATES = f"""WITH {_DIMENSION}
SELECT ClienteId, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT Segmento) AS BIGINT) AS segmentos
FROM dim WHERE ClienteId IS NOT NULL GROUP BY ClienteId HAVING count(*) > 1"""

UNION_BY_NAME = """SELECT * FROM visit_feed WHERE source = 'sigsaude'
UNION ALL BY NAME
SELECT * FROM visit_feed WHERE source = 'operadoras'"""

RUN_AUDIT = f"""WITH {_DETAIL},
files AS (SELECT CAST(count(DISTINCT file_name) AS BIGINT) AS n FROM visit_feed),
q AS ({QUALITY_COUNTERS}),
dups AS (SELECT (SELECT count(*) FROM kept) - (SELECT count(*) FROM dedup) AS n)
SELECT {RUN_TIME} AS Execucao, DATE '2023-05-01' AS Periodo_inicio, DATE '2025-12-31' AS Periodo_fim,
    'R$' AS Moeda, 'SP, RJ, MG, PR, RS, BA' AS UF_incluir, 'A, B, C' AS Categoria_incluir,
    files.n AS Arquivos_lidos, q.Registros_importados,
    CAST((SELECT count(*) FROM detail) AS BIGINT) AS Registros_filtrados,
    q.Descartes_data_invalida, q.Negativos_Qtde_zerados, q.Negativos_Preco_zerados,
    CAST(dups.n AS BIGINT) AS Duplicados_removidos,
    (SELECT P90 FROM p90) AS Percentil90_Receita,
    CAST((SELECT count(*) FROM detail) AS BIGINT) AS Persistidos_SQL
FROM files, q, dups"""

# ---------------------------------------------------------------- mapping

MAP_VALUES_LOOKUP = f"""WITH entries AS (
    SELECT lower({strip('De')}) AS nf, min(Para) AS Para, count(DISTINCT Para) > 1 AS ambiguous
    FROM insurer_map WHERE De IS NOT NULL AND Para IS NOT NULL GROUP BY 1
)
SELECT f.file_name, f.line_no,
    CASE WHEN e.Para IS NOT NULL AND NOT e.ambiguous THEN e.Para ELSE f.Operadora END AS Operadora,
    coalesce(e.ambiguous, false) AS ambiguous
FROM visit_feed f LEFT JOIN entries e ON lower({strip('f.Operadora')}) = e.nf"""

# ---------------------------------------------------------------- store

_STORE_BATCH = f"""{_STAGED},
batch AS (
    SELECT Data, CASE WHEN ClienteId = '' THEN CAST(0 AS BIGINT) ELSE try_cast(ClienteId AS BIGINT) END AS ClienteId,
        Procedimento, Operadora, Categoria, Qtde, PrecoUnitario, Receita
    FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY Data, CASE WHEN ClienteId = '' THEN CAST(0 AS BIGINT) ELSE try_cast(ClienteId AS BIGINT) END, Procedimento
        ORDER BY {_RANK} DESC, file_name DESC, line_no DESC) = 1
)"""

CONSTRAINT_VIOLATIONS = f"""WITH {_STAGED}
SELECT 'duplicate_key' AS violation, Data, ClienteId, Procedimento, CAST(NULL AS VARCHAR) AS coluna,
    CAST(count(*) AS BIGINT) AS n, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM staged GROUP BY Data, ClienteId, Procedimento HAVING count(*) > 1
UNION ALL
SELECT 'too_long', Data, ClienteId, Procedimento, 'Operadora', CAST(length(Operadora) AS BIGINT), file_name, line_no
FROM staged WHERE length(Operadora) > 50
UNION ALL
SELECT 'too_long', Data, ClienteId, Procedimento, 'Procedimento', CAST(length(Procedimento) AS BIGINT), file_name, line_no
FROM staged WHERE length(Procedimento) > 50
UNION ALL
SELECT 'too_long', Data, ClienteId, Procedimento, 'Categoria', CAST(length(Categoria) AS BIGINT), file_name, line_no
FROM staged WHERE length(Categoria) > 10"""

_MERGED = f"""{_STORE_BATCH},
merged AS (
    SELECT CASE WHEN s._present THEN s.Data ELSE t.Data END AS Data,
        CASE WHEN s._present THEN s.ClienteId ELSE t.ClienteId END AS ClienteId,
        CASE WHEN s._present THEN s.Procedimento ELSE t.Procedimento END AS Procedimento,
        CASE WHEN s._present THEN {RUN_TIME} ELSE t.LoadDate END AS LoadDate,
        coalesce(s._present, false) AS touched,
        CASE WHEN t.Id IS NULL THEN 'new'
             WHEN s._present IS NULL THEN 'untouched'
             WHEN t.Operadora IS DISTINCT FROM s.Operadora OR t.Categoria IS DISTINCT FROM s.Categoria
               OR t.Qtde IS DISTINCT FROM s.Qtde OR t.PrecoUnitario IS DISTINCT FROM s.PrecoUnitario
               OR t.Receita IS DISTINCT FROM s.Receita THEN 'changed'
             ELSE 'unchanged' END AS status
    FROM stored_visits t
    FULL OUTER JOIN (SELECT *, true AS _present FROM batch) s
      ON t.Data IS NOT DISTINCT FROM s.Data AND t.ClienteId IS NOT DISTINCT FROM s.ClienteId
     AND t.Procedimento IS NOT DISTINCT FROM s.Procedimento
)"""

MERGE_CHANGE_SUMMARY = f"""WITH {_MERGED}
SELECT status, CAST(count(*) AS BIGINT) AS linhas FROM merged GROUP BY status"""

STAMP_LOAD_DATE = f"""WITH {_MERGED}
SELECT Data, ClienteId, Procedimento, LoadDate, touched FROM merged"""


def _fitting(kind: str) -> str:
    """Staged rows that the stored fact can hold, with customer ids of this integer type."""
    return f"""{_STAGED},
fitting AS (
    SELECT * REPLACE (CASE WHEN ClienteId = '' THEN 0 ELSE try_cast(ClienteId AS {kind}) END AS ClienteId), {_RANK} AS rank
    FROM staged
    WHERE length(Operadora) <= 50 AND length(Procedimento) <= 50 AND length(Categoria) <= 10
      AND (ClienteId = '' OR try_cast(ClienteId AS {kind}) IS NOT NULL)
)"""


_VALUES = "(Operadora, Categoria, Qtde, PrecoUnitario, Receita)"


def _values(table: str) -> str:
    return _VALUES.replace("(", f"({table}.").replace(", ", f", {table}.")


WITHDRAW_FILES = f"""WITH {_fitting('BIGINT')},
loaded AS (
    SELECT Data, ClienteId, Procedimento, Operadora, Categoria, Qtde, PrecoUnitario, Receita, rank, file_name, line_no,
        source = 'operadoras' AND year(timezone('UTC', received_at)) = 2025 AS wrong
    FROM fitting
    UNION ALL
    SELECT Data, ClienteId, Procedimento, Operadora, Categoria, Qtde, PrecoUnitario, Receita, 0, '', 0, false
    FROM stored_visits
),
before AS (
    SELECT * FROM loaded QUALIFY row_number() OVER (
        PARTITION BY Data, ClienteId, Procedimento ORDER BY rank DESC, file_name DESC, line_no DESC) = 1
),
after AS (
    SELECT * FROM loaded WHERE NOT wrong QUALIFY row_number() OVER (
        PARTITION BY Data, ClienteId, Procedimento ORDER BY rank DESC, file_name DESC, line_no DESC) = 1
)
SELECT b.Data, b.ClienteId, b.Procedimento, CASE WHEN a.rank IS NULL THEN 'removida' ELSE 'revertida' END AS acao,
    b.Receita AS Receita_antes, a.Receita AS Receita_depois
FROM before b LEFT JOIN after a ON a.Data IS NOT DISTINCT FROM b.Data AND a.ClienteId IS NOT DISTINCT FROM b.ClienteId
    AND a.Procedimento IS NOT DISTINCT FROM b.Procedimento
WHERE a.rank IS NULL OR {_values('a')} IS DISTINCT FROM {_values('b')}"""

DATABASE_CHANGE_SET = f"""WITH {_fitting('INTEGER')},
batch AS (
    SELECT * FROM fitting QUALIFY row_number() OVER (
        PARTITION BY Data, ClienteId, lower(rtrim(Procedimento, ' ')) ORDER BY rank DESC, file_name DESC, line_no DESC) = 1
)
SELECT CASE WHEN t.Data IS NULL THEN 'insert' ELSE 'update' END AS acao, t.Id, b.Data, b.ClienteId, b.Operadora,
    CASE WHEN t.Data IS NULL THEN b.Procedimento ELSE t.Procedimento END AS Procedimento,
    b.Categoria, b.Qtde, b.PrecoUnitario, b.Receita
FROM batch b LEFT JOIN stored_visits t ON t.Data = b.Data AND t.ClienteId = b.ClienteId
    AND lower(rtrim(t.Procedimento, ' ')) = lower(rtrim(b.Procedimento, ' '))
WHERE t.Data IS NULL OR {_values('t')} IS DISTINCT FROM {_values('b')}"""


# ---------------------------------------------------------------- corrections of the feed

_FILTERED = f"""{_CLEAN},
filtered AS (
    SELECT *, strftime(Data, '%Y-%m') AS Mes, strftime(timezone('UTC', received_at), '%Y-%m') AS Chegada FROM clean
    WHERE Data >= DATE '2023-05-01' AND Data <= DATE '2025-12-31'
      AND UF IN ('SP', 'RJ', 'MG', 'PR', 'RS', 'BA') AND Categoria IN ('A', 'B', 'C')
)"""

REVENUE_RESTATEMENT = f"""WITH {_FILTERED},
grid AS (SELECT DISTINCT Mes, Chegada FROM filtered),
known AS (
    SELECT g.Mes, g.Chegada, f.Receita,
        min(f.Chegada) OVER (PARTITION BY g.Mes, g.Chegada, f.Data, f.ClienteId, f.Procedimento) AS primeira
    FROM grid g JOIN filtered f ON f.Mes = g.Mes AND f.Chegada <= g.Chegada
    QUALIFY row_number() OVER (PARTITION BY g.Mes, g.Chegada, f.Data, f.ClienteId, f.Procedimento
                               ORDER BY f.received_at DESC, f.file_name DESC, f.line_no DESC) = 1
),
sums AS (
    SELECT Mes, Chegada, sum(Receita) AS Receita,
        coalesce(sum(Receita) FILTER (WHERE primeira = Chegada), 0) AS Novas
    FROM known GROUP BY Mes, Chegada
)
SELECT Mes, Chegada, CAST(Receita AS DECIMAL(28,4)) AS Receita, CAST(Novas AS DECIMAL(28,4)) AS Novas,
    CAST(Receita - Novas - coalesce(lag(Receita) OVER (PARTITION BY Mes ORDER BY Chegada), 0) AS DECIMAL(28,4)) AS Correcoes
FROM sums"""

DOUBLE_BILLED_VISITS = f"""WITH kept AS ({DEDUP_KEEP_LAST}),
named AS (
    SELECT *, {_RANK} AS rank, try_cast(ClienteId AS HUGEINT) AS cliente,
        regexp_replace(lower(Procedimento), '{WS}|-', '', 'g') AS codigo
    FROM kept WHERE regexp_full_match(ClienteId, '[0-9]+')
),
valid AS (
    SELECT Data, cliente, codigo, max((rank, file_name, line_no)) AS last
    FROM named WHERE codigo <> '' GROUP BY ALL
)
SELECT n.file_name, n.line_no, n.Data, n.ClienteId, n.Procedimento, n.Receita,
    v.last[2] AS valida_file_name, v.last[3] AS valida_line_no
FROM named n JOIN valid v USING (Data, cliente, codigo)
WHERE (n.file_name, n.line_no) <> (v.last[2], v.last[3])"""


PROJECT_FINAL_REVENUE = f"""WITH changes AS (SELECT Mes, Chegada, Novas + Correcoes AS valor FROM ({REVENUE_RESTATEMENT})),
months AS (SELECT CAST(m AS DATE) AS m, datediff('month', m, DATE '2025-12-01') AS age
    FROM generate_series(DATE '2023-05-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
known AS (
    SELECT m, age, k, (SELECT coalesce(sum(valor), 0) FROM changes c
        WHERE c.Mes = strftime(m, '%Y-%m') AND c.Chegada <= strftime(m + to_months(CAST(k AS INTEGER)), '%Y-%m')) AS v
    FROM months, generate_series(0, 31) g(k) WHERE k <= age
),
growth AS (
    SELECT a.k, CASE WHEN sum(a.v) = 0 THEN 1 ELSE CAST(sum(b.v) AS DOUBLE) / CAST(sum(a.v) AS DOUBLE) END AS g
    FROM known a JOIN known b ON a.m = b.m AND b.k = a.k + 1 GROUP BY a.k
)
SELECT strftime(m, '%Y-%m') AS Mes, CAST(v AS DECIMAL(28,4)) AS Conhecida,
    CAST(v AS DOUBLE) * coalesce((SELECT product(g ORDER BY growth.k) FROM growth WHERE growth.k >= age), 1) AS Prevista,
    CAST(coalesce((SELECT sum(valor) FROM changes c WHERE c.Mes = strftime(m, '%Y-%m')), 0) AS DECIMAL(28,4)) AS Final
FROM known WHERE k = age"""

RECONCILE_SOURCES = f"""WITH {_CLEAN},
named AS (
    SELECT *, regexp_full_match(ClienteId, '[0-9]+') AND regexp_replace(lower(Procedimento), '{WS}|-', '', 'g') <> '' AS known,
        CASE WHEN known THEN ltrim(ClienteId, '0') ELSE file_name END AS a,
        CASE WHEN known THEN regexp_replace(lower(Procedimento), '{WS}|-', '', 'g') ELSE CAST(line_no AS VARCHAR) END AS b
    FROM clean
),
last AS (
    SELECT *, coalesce(known, false) AS matches FROM named
    QUALIFY row_number() OVER (PARTITION BY source, Data, matches, a, b ORDER BY file_name DESC, line_no DESC) = 1
),
s AS (SELECT * FROM last WHERE source = 'sigsaude'), o AS (SELECT * FROM last WHERE source = 'operadoras')
SELECT coalesce(s.Data, o.Data) AS Data,
    s.file_name AS sigsaude_file_name, s.line_no AS sigsaude_line_no, s.Receita AS sigsaude_Receita,
    o.file_name AS operadoras_file_name, o.line_no AS operadoras_line_no, o.Receita AS operadoras_Receita,
    CASE WHEN o.file_name IS NULL THEN 'so_sigsaude' WHEN s.file_name IS NULL THEN 'so_operadoras'
         WHEN s.Receita = o.Receita THEN 'igual' ELSE 'divergente' END AS situacao,
    CAST(coalesce(o.Receita, 0) - coalesce(s.Receita, 0) AS DECIMAL(19,4)) AS diferenca
FROM s FULL JOIN o ON s.Data = o.Data AND s.matches = o.matches AND s.a = o.a AND s.b = o.b"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    names = [
        "clean_report_profile", "drop_invalid_dates", "coerce_numeric", "clamp_negatives",
        "impute_revenue", "trim_strings", "parse_dates_multi_format", "parse_decimal_comma",
        "default_strings", "normalize_for_load", "project_for_storage", "filter_period",
        "filter_allow_lists", "filter_optional_range", "dedup_keep_last", "enrich_dimension",
        "percentile_threshold", "flag_high_value", "refresh_all", "scan_saved_detail", "top_insurers", "top_procedures",
        "refresh_rankings", "top_series", "pivot_month_category_insurer", "pivot_month_customer",
        "dashboard_series", "refresh_dashboard", "dashboard_series_by", "segment_revenue_share",
        "monthly_revenue_by_segment_and_state", "customer_revenue_history",
        "kpi_summary", "kpi_top_insurers", "kpi_top_procedures", "monthly_revenue",
        "insurer_monthly_revenue", "quality_counters", "reject_invalid_rows", "file_quality_summary",
        "late_arrival_report", "scan_dimension", "dimension_duplicates", "union_by_name", "run_audit",
        "map_values_lookup", "constraint_violations", "merge_change_summary", "stamp_load_date",
        "revenue_restatement", "double_billed_visits", "revenue_subtotals", "care_episodes",
        "project_final_revenue", "reconcile_sources", "withdraw_files", "database_change_set",
    ]
    return {name: globals()[name.upper()] for name in names}

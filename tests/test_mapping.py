from visitledger.operators import mapping


def map_df(spark, pairs):
    return spark.createDataFrame(pairs, "De string, Para string")


# Made-up insurer spellings for the test.
PAIRS = [
    ("  Alfa ", "Alfa Saúde"),
    ("ALFA", "Alfa Saúde"),
    ("Beta", "Beta Vida"),
    ("beta", "Beta Med"),
    ("Gama", "Delta"),
    ("delta", "Épsilon"),
    ("épsilon", "Gama"),
    ("Zeta", "Zeta"),
    ("", "Vazio"),
    (None, "Nada"),
    ("Eta", None),
]


def test_lookup_recodes_and_reports_ambiguity(spark):
    feed = spark.createDataFrame([(1, " alfa"), (2, "BETA"), (3, "Omega"), (4, None), (5, "")], "line_no int, Operadora string")
    out = {r["line_no"]: (r["Operadora"], r["ambiguous"]) for r in mapping.map_values_lookup(feed, map_df(spark, PAIRS)).collect()}
    assert out == {1: ("Alfa Saúde", False), 2: ("BETA", True), 3: ("Omega", False), 4: (None, False), 5: ("Vazio", False)}
    amb = mapping.ambiguous_map_keys(map_df(spark, PAIRS)).collect()
    assert [(r["chave"], r["destinos"]) for r in amb] == [("beta", ["Beta Med", "Beta Vida"])]


def test_inline_map_is_exact_and_not_chained(spark):
    feed = spark.createDataFrame([(1, "PRC-0001"), (2, "prc-0001"), (3, "A"), (4, None)], "line_no int, Procedimento string")
    out = mapping.map_values_inline(feed, "Procedimento", {"PRC-0001": "A", "A": "B"}).collect()
    assert {r["line_no"]: r["Procedimento"] for r in out} == {1: "A", 2: "prc-0001", 3: "B", 4: None}


def brute_chains(pairs):
    entries = {}
    for de, para in pairs:
        if de is None or para is None:
            continue
        entries.setdefault(de.strip().lower(), set()).add(para)
    ok = {k: next(iter(v)) for k, v in entries.items() if len(v) == 1}
    out = {}
    for key in ok:
        value, steps, seen, current, cycle = ok[key], 1, {key}, key, False
        while True:
            nxt = value.strip().lower()
            if nxt == current or nxt not in ok:
                break
            if nxt in seen:
                cycle = True
                break
            value, steps, current = ok[nxt], steps + 1, nxt
            seen.add(nxt)
        out[key] = (value, steps, cycle)
    return out


def test_chains_match_brute_force(spark):
    got = {r["chave"]: (r["final"], r["passos"], r["ciclo"]) for r in mapping.resolve_map_chains(map_df(spark, PAIRS)).collect()}
    assert got == brute_chains(PAIRS)
    assert got["gama"] == ("Gama", 3, True) and got["zeta"] == ("Zeta", 1, False)


def test_chains_on_the_insurer_map(spark, sf001):
    pairs = [(r["De"], r["Para"]) for r in spark.read.parquet(f"{sf001}/insurer_map.parquet").collect()]
    got = {r["chave"]: (r["final"], r["passos"], r["ciclo"]) for r in mapping.resolve_map_chains(map_df(spark, pairs)).collect()}
    assert got == brute_chains(pairs)

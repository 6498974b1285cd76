import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from compare import edits
from rostersnap.functions.dates import is_compact_date
from rostersnap.operators.screening import party_names, similar_parties
from rostersnap.plans import records, reports
from rostersnap.plans.inputs import exclusion_rows, raw_fields


def _valid_date(s):
    if len(s) != 8 or not s.isascii() or not s.isdigit() or s[:4] == "0000":
        return False
    try:
        dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        return True
    except ValueError:
        return False


def _brute_components(nodes, fields):
    """Union-find over link keys, written independently of the Spark job."""
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first_with = {}
    for i, row in enumerate(nodes):
        r = dict(zip(fields, row, strict=True))
        keys = []
        if r["NPI"] not in ("0000000000", ""):
            keys.append(("npi", r["NPI"]))
        last = r["LASTNAME"].strip(" ").upper()
        if last and _valid_date(r["DOB"]):
            keys.append(("person", last, r["FIRSTNAME"].strip(" ").upper(), r["DOB"]))
        bus = r["BUSNAME"].strip(" ").upper()
        if bus:
            keys.append(("entity", bus, r["ZIP"]))
        for k in keys:
            if k in first_with:
                parent[find(i)] = find(first_with[k])
            else:
                first_with[k] = i
    groups = defaultdict(set)
    for i in range(len(nodes)):
        groups[find(i)].add(nodes[i])
    return {frozenset(g) for g in groups.values()}


def test_record_ids_equal_brute_force_components(spark, odd_tables):
    out = records.stable_record_ids(spark, odd_tables)
    fields = raw_fields(exclusion_rows(spark, odd_tables))
    rows = out.collect()
    by_id = defaultdict(set)
    sizes = {}
    for r in rows:
        node = tuple(r[f] for f in fields)
        by_id[r["record_id"]].add(node)
        sizes[r["record_id"]] = r["record_rows"]
    assert all(len(v) == sizes[k] for k, v in by_id.items())
    nodes = sorted({tuple(r[f] for f in fields) for r in rows})
    assert len(nodes) == len(rows)
    assert {frozenset(v) for v in by_id.values()} == _brute_components(nodes, fields)


def test_distinct_estimates_within_five_percent(spark, tables):
    est = dict(reports.approx_distinct_npis_per_snapshot(spark, tables).collect())
    rows = exclusion_rows(spark, tables)
    exact = dict(
        rows.filter(~F.col("NPI").isin("0000000000", "") & F.col("NPI").isNotNull())
        .groupBy("snapshot_file").agg(F.countDistinct("NPI")).collect()
    )
    assert set(est) == {r[0] for r in rows.select("snapshot_file").distinct().collect()}
    for name, value in est.items():
        truth = exact.get(name, 0)
        assert abs(value - truth) <= 0.05 * truth, (name, value, truth)


def test_age_quantiles_within_one_percent_of_rank(spark, tables):
    got = {r["snapshot_file"]: r for r in reports.approx_exclusion_age_quantiles(spark, tables).collect()}
    rows = exclusion_rows(spark, tables).filter(F.col("snapshot_file").startswith("excl"))
    age = F.datediff(
        F.to_date(F.substring("snapshot_file", -12, 8), "yyyyMMdd"), F.to_date("EXCLDATE", "yyyyMMdd")
    )
    ages = defaultdict(list)
    for r in rows.filter(is_compact_date("EXCLDATE")).select("snapshot_file", age.alias("a")).collect():
        ages[r["snapshot_file"]].append(r["a"])
    for name, values in ages.items():
        values.sort()
        n = len(values)
        assert got[name]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[name][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1, (name, col)


def test_similar_parties_match_brute_force(spark, tables):
    # Names made up to differ in accents, scripts, spacing and typing errors, beside those of the tables.
    made_up = [("JOSÉ", "VALLÉRIO", ""), ("jose", "Vallerio ", ""), ("", "", "ACME, INC."), ("", None, "Acme Inc"), ("", "", "ACMEE INC"),
               ("ОЛЕГ", "ИВАНОВ", ""), ("ОЛЕГ", "ИВАНОВА", ""), ("AN", "NGUYỄN", ""), ("An", "Nguyen", ""), ("", "", "?!"), ("", "Ng", ""), ("", "N", "")]
    names = spark.createDataFrame(made_up, "FIRSTNAME string, LASTNAME string, BUSNAME string")
    stored = exclusion_rows(spark, tables).filter("snapshot_file = 'excl_r_20241215.csv'").select(names.columns).union(names)
    parties = party_names(stored)
    known = [(r["kind"], r["folded"], tuple(r["spellings"])) for r in parties.collect()]
    expected = {(s, ()) for _, _, s in known if len(s) > 1}
    for kind, name, spellings in known:
        for other_kind, other, other_spellings in known:
            limit = 1 if min(len(name), len(other)) <= 8 else 2
            if kind == other_kind and name < other and abs(len(name) - len(other)) <= limit and edits(name, other) <= limit:
                expected.add((spellings, other_spellings))
    found = [(tuple(r["spellings"]), tuple(r["other_spellings"])) for r in similar_parties(parties).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {(("ИВАНОВА, ОЛЕГ",), ("ИВАНОВ, ОЛЕГ",)), (("NGUYỄN, AN", "Nguyen, An"), ())} <= expected

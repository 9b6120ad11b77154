"""Operators on small hand-built frames: NULL, NaN, constants, text, ties."""

from __future__ import annotations

import math

import pytest

from riskframe.operators import clean, correlation, profile
from riskframe.plans import features, metrics


@pytest.fixture(scope="module")
def edge_values(spark):
    rows = [(1, 1.0, 1.0, 5, 1.0, "a"), (2, 2.0, 2.0, 5, float("nan"), "b"),
            (3, 3.0, 3.0, 5, None, None), (4, None, 9.0, 5, 4.0, "a")]
    return spark.createDataFrame(rows, "id int, x double, y double, k int, n double, s string")


def _by_name(df, key="column_name"):
    return {r[key]: r for r in df.collect()}


def test_missing_counts_cover_nan_only_for_floats(edge_values):
    got = _by_name(profile.missing_counts(edge_values))
    assert {c: got[c]["n_missing"] for c in ["id", "x", "y", "k", "n", "s"]} == \
        {"id": 0, "x": 1, "y": 0, "k": 0, "n": 2, "s": 1}


def test_distinct_counts_ignore_null_and_count_nan_once(edge_values):
    got = _by_name(profile.distinct_counts(edge_values, ["x", "y", "k", "n"]))
    assert {c: got[c]["n_distinct"] for c in ["x", "y", "k", "n"]} == {"x": 3, "y": 4, "k": 1, "n": 3}


def test_describe_uses_sample_deviation_and_skips_text(edge_values):
    got = _by_name(profile.describe(edge_values))
    assert "s" not in got
    assert got["y"]["mean"] == pytest.approx(3.75)
    assert got["y"]["stddev"] == pytest.approx(3.593976, abs=1e-6)
    assert got["n"]["n"] == 2
    assert got["k"]["stddev"] == 0.0


def test_correlation_drops_incomplete_pairs_and_is_null_for_constants(edge_values):
    got = _by_name(correlation.target_correlations(edge_values, "y", ["x", "k", "y"]))
    assert got["x"]["corr"] == pytest.approx(1.0)
    assert got["k"]["corr"] is None
    assert got["y"]["corr"] == pytest.approx(1.0)


def test_correlation_matrix_is_symmetric_with_unit_diagonal(edge_values):
    rows = correlation.correlation_matrix(edge_values, ["x", "y", "k"]).collect()
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in rows}
    assert len(m) == 9
    assert m[("x", "y")] == m[("y", "x")] == pytest.approx(1.0)
    assert m[("k", "k")] is None and m[("x", "x")] == pytest.approx(1.0)


def test_recodes_keep_nulls_and_are_not_clamps(spark):
    rows = [(1, 0, 0, -2), (2, 1, 5, -1), (3, 2, 6, 0), (4, 3, 1, 9), (5, 4, 7, -3), (6, None, None, None)]
    df = spark.createDataFrame(rows, "ID int, MARRIAGE int, EDUCATION int, PAY_0 int")
    out = clean.recode_values(df, "MARRIAGE", {0: 3})
    out = clean.collapse_categories(out, "EDUCATION", [0, 5, 6], 4)
    out = clean.recode_columns(out, ["PAY_0"], {-2: 0, -1: 0})
    got = {r["ID"]: (r["MARRIAGE"], r["EDUCATION"], r["PAY_0"]) for r in out.collect()}
    assert got == {1: (3, 4, 0), 2: (1, 4, 0), 3: (2, 4, 0), 4: (3, 1, 9), 5: (4, 7, -3),
                   6: (None, None, None)}
    assert out.schema == df.schema


def test_recode_mapping_is_simultaneous(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "c int")
    got = [r["c"] for r in clean.recode_values(df, "c", {1: 2, 2: 1}).orderBy("c").collect()]
    assert got == [1, 2, 3]


def test_project_is_case_insensitive(spark):
    df = spark.createDataFrame([(1, 0)], "ID bigint, DEFAULT int")
    out = clean.project(df, ["id", "Default"], rename={"default": "label"})
    assert out.columns == ["ID", "label"]


@pytest.fixture(scope="module")
def edge_scores(spark):
    rows = [(1, 1.0, 0.9, 1.0), (2, 0.0, 0.8, 1.0), (3, 1.0, 0.8, 1.0), (4, 1.0, 0.5, 0.0),
            (5, 0.0, 0.5, 0.0), (6, 0.0, 0.3, 0.0), (7, 1.0, 0.2, 0.0), (8, 0.0, 0.1, 0.0)]
    return spark.createDataFrame(rows, "id int, label double, score double, prediction double")


def test_exact_auc_counts_ties_as_half(edge_scores):
    row = metrics.roc_auc(edge_scores).first()
    assert (row["n_pos"], row["n_neg"]) == (4, 4)
    assert row["auc"] == pytest.approx(11 / 16)


def test_auc_is_null_for_a_single_class(edge_scores):
    assert metrics.roc_auc(edge_scores.where("label = 1")).first()["auc"] is None


def test_roc_points(edge_scores):
    pts = sorted(((r["fpr"], r["tpr"]) for r in metrics.roc_curve(edge_scores).collect()))
    assert pts == [(0, 0), (0, 0.25), (0.25, 0.5), (0.5, 0.75), (0.75, 0.75), (0.75, 1), (1, 1)]


def test_binned_auc_close_to_exact(edge_scores):
    assert metrics.approx_roc_auc(edge_scores).first()["auc_approx"] == pytest.approx(11 / 16)


def test_auc_spread_over_many_ranges_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(i % 3, float(rnd.random() < 0.3), round(rnd.random(), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, label double, score double")
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, ["g"], ).collect()}
    for g in range(3):
        pos = [s for gg, lab, s in rows if gg == g and lab == 1]
        neg = [s for gg, lab, s in rows if gg == g and lab == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_class_weights_leave_null_labels_unweighted(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (2,)], "DEFAULT int")
    got = [r["weight"] for r in features.class_weights(df, "DEFAULT").collect()]
    assert got[0] == 0.85 and got[1] == pytest.approx(0.15) and got[2] is None
    assert got[3] == pytest.approx(0.15)


def test_hash_split_is_independent_of_partitioning(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "ID")
    a = {r["ID"]: r["split"] for r in df.select("ID", features.split_of().alias("split")).collect()}
    b = {r["ID"]: r["split"] for r in df.repartition(7).select("ID", features.split_of().alias("split")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_pearson_never_raises_on_constant_input(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    row = correlation.pair_correlation(df, "a", ["b"]).first()
    assert row["corr"] is None
    assert not math.isnan(correlation.pair_correlation(df, "b", ["b"]).first()["corr"])


def test_calibration_deciles_keep_ties_together_and_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Coarse scores give many ties; NULL and NaN scores and a label of 2 are not counted.
    rows = [(i % 2, float(rnd.random() < 0.25), round(rnd.random(), 2)) for i in range(4000)]
    rows += [(0, 1.0, None), (0, 0.0, float("nan")), (1, 2.0, 0.5)]
    df = spark.createDataFrame(rows, "g int, label double, score double")
    got = {(r["g"], r["decile"]): r for r in metrics.calibration(df, ["g"]).collect()}
    want = {}
    for g in range(2):
        scored = [(lab, s) for gg, lab, s in rows
                  if gg == g and s is not None and not math.isnan(s) and lab in (0.0, 1.0)]
        for lab, s in scored:
            below = sum(1 for _, t in scored if t < s)
            d = min(10 * below // len(scored), 9)
            cell = want.setdefault((g, d), {"n": 0, "n_default": 0, "sum": 0.0, "scores": set()})
            cell["n"] += 1
            cell["n_default"] += int(lab == 1.0)
            cell["sum"] += s
            cell["scores"].add(s)
    assert set(got) == set(want)
    seen = {}
    for key, cell in want.items():
        row = got[key]
        assert (row["n"], row["n_default"]) == (cell["n"], cell["n_default"])
        assert row["mean_score"] == pytest.approx(cell["sum"] / cell["n"], abs=1e-12)
        for s in cell["scores"]:
            assert seen.setdefault((key[0], s), key[1]) == key[1]


def test_utilisation_skips_unknown_balances_and_zero_limits(spark):
    rows = [(1, 1000, 500, 1), (1, 1000, None, 1), (1, 0, 300, 1), (2, 200, 300, 2), (2, 100, -50, None)]
    df = spark.createDataFrame(rows, "SEX int, LIMIT_BAL int, BILL_AMT1 int, EDUCATION int")
    out = profile.segment_utilisation(df, "LIMIT_BAL", [("m1", "BILL_AMT1")], ["SEX", "EDUCATION"])
    got = {(r["column_name"], r["value"]): r for r in out.collect()}
    assert set(got) == {("SEX", 1), ("SEX", 2), ("EDUCATION", 1), ("EDUCATION", 2), ("EDUCATION", None)}
    one = got[("SEX", 1)]
    assert (one["n"], one["total_balance"], one["total_limit"]) == (1, 500, 1000)
    two = got[("SEX", 2)]
    assert (two["n"], two["total_balance"], two["total_limit"]) == (2, 250, 300)
    assert two["utilisation"] == pytest.approx(250 / 300)
    assert two["mean_utilisation"] == pytest.approx((1.5 - 0.5) / 2)
    assert two["over_limit_share"] == pytest.approx(0.5)


def test_rising_streaks_matches_brute_force(spark):
    periods = [1, 2, 3, 4]
    series = {
        ("a", 1): {0: 9.0, 1: 0.1, 2: 0.2, 3: 0.3, 4: 0.5},   # rises; period 0 is outside the window
        ("a", None): {1: 0.1, 2: 0.2, 3: 0.3, 4: 0.4},        # NULL segment value, rises
        ("b", 1): {1: 0.1, 2: 0.2, 3: 0.2, 4: 0.6},           # flat step breaks the streak
        ("b", 2): {1: 0.1, 3: 0.3, 4: 0.5},                   # period 2 missing
        ("c", 7): {2: 0.1, 3: 0.2, 4: 0.3},                   # starts late
        ("a", 3): {1: 0.1, 2: 0.2, 3: 0.3, 4: 0.4},           # ties ("a", None): NULL ranks first
        ("d", 1): {1: 0.4, 2: 0.3, 3: 0.2, 4: 0.1},           # falls
        ("d", 2): {1: 0.1, 2: 0.2, 3: 0.3, 4: None},          # unknown last value
    }
    rows = [(k[0], k[1], p, v, 10 * p) for k, s in series.items() for p, v in s.items()]
    df = spark.createDataFrame(rows, "column_name string, value int, month int, u double, n int")
    out = profile.rising_streaks(df, ["column_name", "value"], "month", "u", periods, carry=["n"])

    want = []
    for key, s in series.items():
        vals = [s.get(p) for p in periods]
        if all(v is not None for v in vals) and all(b > a for a, b in zip(vals, vals[1:])):
            want.append((key, vals[-1] - vals[0]))
    want.sort(key=lambda kv: (-round(kv[1], 12), kv[0][0], kv[0][1] is not None, kv[0][1] or 0))
    got = sorted(out.collect(), key=lambda r: r["rise_rank"])
    assert [((r["column_name"], r["value"])) for r in got] == [k for k, _ in want]
    for r, (_key, rise) in zip(got, want):
        assert r["rise"] == pytest.approx(rise)
        assert (r["from_period"], r["to_period"], r["n"]) == (1, 4, 40)
        assert r["value_to"] - r["value_from"] == pytest.approx(r["rise"])
    assert [r["rise_rank"] for r in got] == list(range(1, len(want) + 1))


def test_numbering_in_range_slices(spark):
    from pyspark.sql import functions as F

    # Many distinct values, repeated counts and a NULL value, so the order
    # needs its tie-break and several slices are cut.
    rows = [(v, (v * 7919) % 13) for v in range(600)] + [(None, 5)]
    df = spark.createDataFrame(rows, "value int, n long")
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    sliced = profile.numbered(df, order).collect()

    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] if r[0] is not None else 0))
    expected = {(v, n): i + 1 for i, (v, n) in enumerate(want)}
    assert len(sliced) == len(rows)
    assert {(r["value"], r["n"]): r["rank"] for r in sliced} == expected


def test_value_counts_ranks_nulls_last_among_ties(spark):
    rows = [(1,), (2,), (2,), (None,), (None,), (3,)]
    df = spark.createDataFrame(rows, "EDUCATION int")
    got = [(r["rank"], r["value"], r["n"]) for r in profile.value_counts(df, "EDUCATION").orderBy("rank").collect()]
    assert got == [(1, 2, 2), (2, None, 2), (3, 1, 1), (4, 3, 1)]


def test_ks_statistic_matches_brute_force(spark):
    nan = float("nan")
    rows = [
        ("a", 0.9, 1), ("a", 0.8, 1), ("a", 0.8, 0), ("a", 0.7, 0), ("a", 0.6, 1),
        ("a", 0.3, 0), ("a", 0.3, 0), ("a", 0.2, 1), ("a", nan, 1), ("a", 0.5, None),
        ("b", 0.4, 1), ("b", 0.6, 1),                       # no negatives
        ("c", 0.5, 0), ("c", 0.5, 1),                       # one tied score
    ]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r for r in metrics.ks_statistic(df, ["g"]).collect()}

    def brute(group):
        usable = [(s, y) for g, s, y in rows if g == group and y is not None and not math.isnan(s)]
        pos = sum(1 for _, y in usable if y == 1)
        neg = sum(1 for _, y in usable if y == 0)
        if not pos or not neg:
            return pos, neg, None, None
        best = None
        for t in sorted({s for s, _ in usable}):
            tpr = sum(1 for s, y in usable if y == 1 and s >= t) / pos
            fpr = sum(1 for s, y in usable if y == 0 and s >= t) / neg
            if best is None or abs(tpr - fpr) >= best[0] - 1e-12:
                best = (abs(tpr - fpr), t)
        return pos, neg, best[0], best[1]

    assert set(got) == {"a", "b", "c"}
    for g, r in got.items():
        pos, neg, ks, threshold = brute(g)
        assert (r["n_pos"], r["n_neg"]) == (pos, neg)
        if ks is None:
            assert r["ks"] is None and r["threshold"] is None
        else:
            assert r["ks"] == pytest.approx(ks)
            assert r["threshold"] == pytest.approx(threshold)


def test_information_value_matches_brute_force(spark):
    rows = [
        (1, 10, 1), (1, 10, 0), (1, 20, 0), (1, 20, 0), (2, 10, 1), (2, 10, 1),
        (2, None, 0), (None, 20, 1), (3, 30, 0),            # value 3 has no defaulters
        (1, 10, None), (2, 20, 2),                          # unlabelled and out-of-domain labels
    ]
    df = spark.createDataFrame(rows, "A int, B int, DEFAULT int")
    got = {(r["column_name"], r["value"]): r for r in profile.information_value(df, "DEFAULT", ["A", "B"]).collect()}

    labelled = [r for r in rows if r[2] in (0, 1)]
    want = {}
    for i, col in enumerate(["A", "B"]):
        values = {r[i] for r in labelled}
        bad = {v: sum(1 for r in labelled if r[i] == v and r[2] == 1) for v in values}
        good = {v: sum(1 for r in labelled if r[i] == v and r[2] == 0) for v in values}
        tb, tg = sum(bad.values()), sum(good.values())
        iv = 0.0
        for v in values:
            sg = (good[v] or 0.5) / tg
            sb = (bad[v] or 0.5) / tb
            woe = math.log(sg / sb)
            want[(col, v)] = (good[v] + bad[v], bad[v], woe, (sg - sb) * woe)
            iv += (sg - sb) * woe
        for v in values:
            want[(col, v)] += (iv,)
    assert set(got) == set(want)
    for key, (n, n_default, woe, part, iv) in want.items():
        r = got[key]
        assert (r["n"], r["n_default"]) == (n, n_default)
        assert r["woe"] == pytest.approx(woe)
        assert r["iv_part"] == pytest.approx(part)
        assert r["iv"] == pytest.approx(iv)


def test_gains_table_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    # Coarse scores give ties; NULL and NaN scores and a label of 2 are not counted;
    # group 2 has no positives, so its lift and capture rate are NULL.
    rows = [(i % 2, float(rnd.random() < 0.3), round(rnd.random(), 2)) for i in range(3000)]
    rows += [(0, 1.0, None), (0, 0.0, float("nan")), (1, 2.0, 0.5)]
    rows += [(2, 0.0, 0.1), (2, 0.0, 0.4), (2, 0.0, 0.4)]
    df = spark.createDataFrame(rows, "g int, label double, score double")
    got = {(r["g"], r["decile"]): r for r in metrics.gains(df, ["g"]).collect()}
    want = {}
    for g in range(3):
        scored = [(lab, s) for gg, lab, s in rows
                  if gg == g and s is not None and not math.isnan(s) and lab in (0.0, 1.0)]
        pos = sum(1 for lab, _ in scored if lab == 1.0)
        cells = {}
        for lab, s in scored:
            above = sum(1 for _, t in scored if t > s)
            d = min(10 * above // len(scored), 9) + 1
            cell = cells.setdefault(d, [0, 0])
            cell[0] += 1
            cell[1] += int(lab == 1.0)
        cum_n = cum_p = 0
        for d in sorted(cells):
            n, p = cells[d]
            cum_n, cum_p = cum_n + n, cum_p + p
            want[(g, d)] = (n, p, cum_n, cum_p, pos, len(scored))
    assert set(got) == set(want)
    for key, (n, p, cum_n, cum_p, pos, total) in want.items():
        row = got[key]
        assert (row["n"], row["n_default"], row["cum_n"], row["cum_default"]) == (n, p, cum_n, cum_p)
        assert row["cum_share"] == pytest.approx(cum_n / total)
        if pos:
            assert row["capture_rate"] == pytest.approx(cum_p / pos)
            assert row["lift"] == pytest.approx((p / n) / (pos / total))
            assert row["cum_lift"] == pytest.approx((cum_p / cum_n) / (pos / total))
        else:
            assert row["lift"] is None and row["capture_rate"] is None and row["cum_lift"] is None
    assert got[(0, 10)]["capture_rate"] == pytest.approx(1.0)


def test_worst_status_default_rates_match_brute_force(spark):
    rows = [(2, 0, 1), (-1, 3, 0), (None, 1, 1), (None, None, 0), (None, None, None),
            (3, 3, None), (0, 0, 0), (0, 0, 0), (1, None, 2)]
    df = spark.createDataFrame(rows, "A int, B int, label int")
    got = {r["worst_status"]: r for r in profile.worst_status_default_rates(df, "label", ["A", "B"]).collect()}
    want = {}
    for a, b, lab in rows:
        known = [v for v in (a, b) if v is not None]
        cell = want.setdefault(max(known) if known else None, [0, 0, 0])
        cell[0] += 1
        cell[1] += lab is not None
        cell[2] += lab == 1
    assert set(got) == set(want)
    for worst, (n, labelled, defaults) in want.items():
        row = got[worst]
        assert (row["n"], row["n_labelled"], row["n_default"]) == (n, labelled, defaults)
        assert row["default_rate"] == (pytest.approx(defaults / labelled) if labelled else None)

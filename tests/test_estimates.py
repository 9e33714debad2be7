"""Anomaly flags, forecasts, imputation and peer groups against brute-force versions.

Each test builds a handful of curated-like rows (made up for the test, with NULLs, NaN, the
state total and an area outside any region among them) and checks the Spark job against a
plain-Python computation of the same definition.
"""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import Row

from indicator_lake.config import DEFAULT_LABELS, KEYS
from indicator_lake.operators import anomalies, forecast, imputation, profiles
from indicator_lake.schemas import CURATED_SCHEMA

STATE = DEFAULT_LABELS.state_total


def curated_row(**kw):
    base = {f.name: None for f in CURATED_SCHEMA.fields}
    base.update(
        topic_area="Topic",
        indicator_title="Ind A",
        year_type="Single Year",
        data_year_title="2020",
        measurement="Percent",
        data_year_num=2020,
        data_year_span=1,
        data_year_period_type="single_year",
        extract_year="2026",
        extract_month="03",
    )
    base.update(kw)
    return Row(**{f.name: base[f.name] for f in CURATED_SCHEMA.fields})


def frame(spark, rows):
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def _loo(values, i):
    others = values[:i] + values[i + 1 :]
    if not others:
        return 0, None, None
    mean = sum(others) / len(others)
    sd = max(statistics.pstdev(others), 0.5)  # the rows are percentages
    z = (values[i] - mean) / sd if len(others) >= anomalies.MIN_PEERS else None
    return len(others), mean, z


def test_anomaly_scores_match_leave_one_out(spark):
    areas = [("A1", "R1", 10.0), ("A2", "R1", 11.0), ("A3", "R1", 12.0), ("A4", "R1", 11.5),
             ("A5", "R1", 95.0), ("B1", "R2", 20.0), ("B2", "R2", 21.0), ("B3", "R2", -1.0)]
    rows = [curated_row(geographic_area=a, dsrip_region=r, rate_percent_num=v) for a, r, v in areas]
    rows += [
        curated_row(geographic_area=STATE, dsrip_region=None, rate_percent_num=15.0),
        curated_row(geographic_area="Loose", dsrip_region=None, rate_percent_num=400.0),
        curated_row(geographic_area="A6", dsrip_region="R1", rate_percent_num=None),
        curated_row(geographic_area="A7", dsrip_region="R1", rate_percent_num=float("nan")),
    ]
    # A history for A1 across years, one year far off.
    for year, v in [(2016, 10.2), (2017, 9.8), (2018, 10.1), (2019, 40.0)]:
        rows.append(curated_row(geographic_area="A1", dsrip_region="R1", rate_percent_num=v,
                                data_year_title=str(year), data_year_num=year))
    out = {
        (r.geographic_area, r.data_year_num): r
        for r in anomalies.value_anomaly_flags(frame(spark, rows)).collect()
    }
    # NULL and NaN values are not judged at all.
    assert ("A6", 2020) not in out and ("A7", 2020) not in out
    assert len(out) == len(areas) + 2 + 4

    peers = [(a, r, v) for a, r, v in areas]
    state_vals = [v for _, _, v in peers]
    for i, (a, r, v) in enumerate(peers):
        got = out[(a, 2020)]
        region_vals = [x for _, rr, x in peers if rr == r]
        n, mean, z = _loo(region_vals, region_vals.index(v))
        assert got.region_peers == n
        assert got.region_mean == pytest.approx(mean)
        assert (got.region_z is None) == (z is None)
        if z is not None:
            assert got.region_z == pytest.approx(z)
        n, mean, z = _loo(state_vals, i)
        assert got.state_peers == n and got.state_z == pytest.approx(z)
    # The far value in R1 and the negative percentage are flagged.
    assert "state" in out[("A5", 2020)].anomaly_reasons
    assert "out_of_range" in out[("B3", 2020)].anomaly_reasons
    assert out[("Loose", 2020)].anomaly_reasons == ["out_of_range"]
    # The state total and the loose area have no region or state peers.
    for a in (STATE, "Loose"):
        assert out[(a, 2020)].region_peers == 0 and out[(a, 2020)].state_z is None
    # History: 2019 against the other four years of A1.
    hist = [10.2, 9.8, 10.1, 40.0, 10.0]
    n, mean, z = _loo(hist, 3)
    assert out[("A1", 2019)].history_peers == n
    assert out[("A1", 2019)].history_z == pytest.approx(z)
    assert "history" in out[("A1", 2019)].anomaly_reasons
    assert not out[("A2", 2020)].is_anomaly


@pytest.mark.parametrize("unit,value,flagged", [("Percent", 90.0, True), ("Percent", 10.1, False),
                                                ("Rate per 10,000", 90.0, True), ("Rate per 10,000", 10.1, False)])
def test_constant_peers_judge_a_far_value_only(spark, unit, value, flagged):
    values = [10.0] * 7 + [value]
    rows = [curated_row(geographic_area=f"A{i}", dsrip_region="R1", measurement=unit, rate_percent_num=v)
            for i, v in enumerate(values)]
    out = {r.geographic_area: r for r in anomalies.value_anomaly_flags(frame(spark, rows)).collect()}
    assert [a for a, r in out.items() if r.is_anomaly] == (["A7"] if flagged else [])


def test_forecast_matches_least_squares(spark):
    points = [
        ("I", "s1", 2015, 1.0), ("I", "s1", 2016, 2.5), ("I", "s1", 2017, 2.9),
        ("I", "s1", 2018, 4.2), ("I", "s1", 2018, 4.0),
        ("I", "s2", 2019, 7.0), ("I", "s2", 2020, 9.0), ("I", "s2", 2020, 8.0),
        ("I", "s3", None, 5.0), ("I", "s3", 2010, float("nan")), ("I", "s3", 2011, 6.0),
    ]
    df = spark.createDataFrame(
        points, "indicator_title string, series_name string, data_year_num int, value double"
    )
    out = {r.series_name: r for r in forecast.rate_forecast(df).collect()}

    xs = [p[2] for p in points if p[1] == "s1"]
    ys = [p[3] for p in points if p[1] == "s1"]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
    intercept = my - slope * mx
    resid = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys))
    se = math.sqrt(resid / (n - 2))
    half = {1: 12.7062, 2: 4.3027, 3: 3.1824, 4: 2.7764}[n - 2] * se * math.sqrt(1 + 1 / n + (2019 - mx) ** 2 / sxx)
    s1 = out["s1"]
    assert (s1.method, s1.forecast_year, s1.point_count) == ("linear_trend", 2019, 5)
    assert s1.slope == pytest.approx(slope)
    assert s1.forecast_value == pytest.approx(intercept + slope * 2019)
    assert s1.lower_95 == pytest.approx(intercept + slope * 2019 - half)
    assert s1.upper_95 == pytest.approx(intercept + slope * 2019 + half)
    # Two distinct years: the larger of the last year's values is carried, no interval.
    s2 = out["s2"]
    assert (s2.method, s2.forecast_value, s2.lower_95, s2.forecast_year) == (
        "last_value", 9.0, None, 2021)
    # NULL years and NaN values are not points.
    assert out["s3"].point_count == 1 and out["s3"].forecast_value == 6.0


def test_imputation_sources_in_order(spark):
    rows = []
    # Area A1's own series: known 2016 and 2020, missing 2018 (interpolate) and 2021 (carry).
    for year, v, text in [(2016, 10.0, "10"), (2018, None, "s"), (2020, 20.0, "20"),
                          (2021, None, "<5")]:
        rows.append(curated_row(geographic_area="A1", dsrip_region="R1", rate_percent_num=v,
                                rate_percent=text, data_year_title=str(year), data_year_num=year))
    # 2022: A2 is suppressed and has no own series; peers A3/A4 in R1 give the region mean.
    for a, v in [("A3", 30.0), ("A4", 50.0), ("A2", None)]:
        rows.append(curated_row(geographic_area=a, dsrip_region="R1", rate_percent_num=v,
                                data_year_title="2022", data_year_num=2022,
                                indicator_title="Ind B"))
    # 2022 in R2: B1 suppressed, no peers in R2, so the state mean is used.
    rows.append(curated_row(geographic_area="B1", dsrip_region="R2", rate_percent_num=None,
                            data_year_title="2022", data_year_num=2022, indicator_title="Ind B"))
    # Not estimated: state total and an area outside any region, with no series of their own.
    rows.append(curated_row(geographic_area=STATE, rate_percent_num=None, data_year_num=2022,
                            indicator_title="Ind B"))
    pop = spark.createDataFrame(
        [("A3", 2022, 2024, 100), ("A4", 2022, 2024, 300), ("A4", 2022, 2023, 1)],
        "geographic_area string, data_year int, vintage int, population long",
    )
    out = {
        (r.geographic_area, r.data_year_num): r
        for r in imputation.suppressed_value_imputation(frame(spark, rows), pop).collect()
    }
    assert set(out) == {("A1", 2018), ("A1", 2021), ("A2", 2022), ("B1", 2022), (STATE, 2022)}
    assert out[("A1", 2018)].estimated_value == pytest.approx(15.0)
    assert out[("A1", 2018)].estimate_method == "area_interpolation"
    assert (out[("A1", 2021)].estimated_value, out[("A1", 2021)].estimate_method) == (
        20.0, "area_carry")
    assert out[("A1", 2021)].rate_percent == "<5"
    # Population-weighted with the newest vintage: (30*100 + 50*300) / 400.
    assert out[("A2", 2022)].estimated_value == pytest.approx(45.0)
    assert out[("A2", 2022)].estimate_method == "region_peers"
    assert out[("B1", 2022)].estimated_value == pytest.approx(40.0)
    assert out[("B1", 2022)].estimate_method == "state_peers"
    assert out[(STATE, 2022)].estimated_value is None
    assert all(r.is_estimate for r in out.values())


def test_imputation_of_repeated_years_and_missing_areas(spark):
    own = [(2018, 10.0), (2018, 30.0), (2018, None), (2020, 40.0), (2019, None)]
    rows = [curated_row(geographic_area="A1", dsrip_region="R1", rate_percent_num=v, data_year_num=y) for y, v in own]
    rows.append(curated_row(rate_percent_num=None, data_year_num=2020))
    pop = spark.createDataFrame([], "geographic_area string, data_year int, vintage int, population long")
    found = imputation.suppressed_value_imputation(frame(spark, rows), pop).collect()
    got = {(r.geographic_area, r.data_year_num): (r.estimated_value, r.estimate_method) for r in found}
    assert got == {
        ("A1", 2018): (20.0, "area_interpolation"),
        ("A1", 2019): (30.0, "area_interpolation"),
        (None, 2020): (40.0, "state_peers"),
    }


def test_profile_clusters_are_nearest_centres(spark):
    # Two well separated groups of areas over four figures, plus an area missing two figures.
    group_a = {"A1": 10.0, "A2": 11.0, "A3": 10.5}
    group_b = {"B1": 50.0, "B2": 52.0, "B3": 51.0}
    rows = []
    for title in ("I1", "I2", "I3", "I4"):
        for a, base in {**group_a, **group_b}.items():
            rows.append(curated_row(geographic_area=a, dsrip_region="R", indicator_title=title,
                                    rate_percent_num=base + len(title)))
    for title in ("I1", "I2"):
        rows.append(curated_row(geographic_area="C1", dsrip_region="R", indicator_title=title,
                                rate_percent_num=49.0))
    rows.append(curated_row(geographic_area=STATE, indicator_title="I1", rate_percent_num=1.0))
    out = {
        r.geographic_area: r
        for r in profiles.county_profile_clusters(frame(spark, rows), k=2).collect()
    }
    assert STATE not in out and len(out) == 7
    assert len({out[a].cluster_id for a in group_a}) == 1
    assert len({out[a].cluster_id for a in (*group_b, "C1")}) == 1
    assert out["A1"].cluster_id != out["B1"].cluster_id
    assert out["C1"].features_used == 2 and out["A1"].features_used == 4
    assert out["A1"].cluster_size == 3 and out["B1"].cluster_size == 4

    # Brute force: recompute standardised profiles and centres and check each assignment.
    feats: dict[str, dict[str, float]] = {}
    for r in rows:
        if r.geographic_area != STATE:
            feats.setdefault(r.indicator_title, {})[r.geographic_area] = r.rate_percent_num
    z: dict[str, dict[str, float]] = {}
    for f, vals in feats.items():
        mean, sd = statistics.fmean(vals.values()), statistics.pstdev(vals.values())
        for a, v in vals.items():
            z.setdefault(a, {})[f] = (v - mean) / sd
    members: dict[int, list[str]] = {}
    for a, r in out.items():
        members.setdefault(r.cluster_id, []).append(a)
    centres = {
        c: {f: statistics.fmean(z[a][f] for a in m if f in z[a]) for f in feats}
        for c, m in members.items()
    }
    for a, r in out.items():
        dist = {c: statistics.fmean((z[a][f] - cz[f]) ** 2 for f in z[a]) for c, cz in centres.items()}
        assert r.cluster_id == min(dist, key=lambda c: (dist[c], c))
        assert r.distance_to_centre == pytest.approx(dist[r.cluster_id])

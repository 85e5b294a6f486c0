"""Stay history on hand-made edge cases against a plain Python ordering."""

from __future__ import annotations

import datetime as dt
import random

from carepath.operators.history import stay_history, thirty_day_labels

D = dt.date


def _brute(rows):
    """Previous stay per stay by sorting each patient's stays (admission, stay id)."""
    by_patient = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            by_patient.setdefault(r[1], []).append(r)
    out = {}
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(stays):
            prev = stays[i - 1] if i else None
            gap = (r[2] - prev[3]).days if prev is not None and prev[3] is not None else None
            out[r[0]] = (prev[0] if prev else None, gap)
    for r in rows:
        out.setdefault(r[0], (None, None))
    return out


def test_edge_cases(spark):
    # Made-up stays: gaps of -1, 0, 30 and 31 days, same-day admissions, a NULL
    # discharge before a return, and rows without a patient or date.
    rows = [
        ("S01", "P1", D(2024, 1, 1), D(2024, 1, 10)),
        ("S02", "P1", D(2024, 1, 9), D(2024, 1, 12)),    # overlaps: gap -1
        ("S03", "P1", D(2024, 1, 12), D(2024, 1, 13)),   # same-day return: gap 0
        ("S04", "P1", D(2024, 2, 12), D(2024, 2, 13)),   # gap 30
        ("S05", "P1", D(2024, 3, 15), None),             # gap 31
        ("S06", "P1", D(2024, 3, 20), D(2024, 3, 21)),   # previous discharge NULL
        ("S08", "P2", D(2024, 5, 1), D(2024, 5, 2)),
        ("S07", "P2", D(2024, 5, 1), D(2024, 5, 3)),     # same admission day: ordered by id
        ("S09", None, D(2024, 5, 1), D(2024, 5, 2)),
        ("S10", "P3", None, D(2024, 5, 2)),
    ]
    df = spark.createDataFrame(rows, "stay_id string, patient_id string, admission_date date, discharge_date date")
    got = {r["stay_id"]: r for r in thirty_day_labels(stay_history(df)).collect()}
    want = _brute(rows)
    for sid, (prev, gap) in want.items():
        assert got[sid]["previous_stay_id"] == prev, sid
        assert got[sid]["days_since_last_discharge"] == gap, sid
        assert got[sid]["is_readmission"] == (prev is not None), sid
    gaps = {sid: got[sid]["days_since_last_discharge"] for sid in ("S02", "S03", "S04", "S05")}
    assert gaps == {"S02": -1, "S03": 0, "S04": 30, "S05": 31}
    assert [got[s]["readmitted_30_days"] for s in ("S02", "S03", "S04", "S05", "S06")] == [
        False, True, True, False, False]
    assert [got[s]["is_30day_readmission"] for s in ("S02", "S03", "S04", "S05", "S06")] == [1, 1, 1, 0, 0]
    assert got["S08"]["previous_stay_id"] == "S07"


def test_random_histories_match(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        adm = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        dis = None if rng.random() < 0.1 else adm + dt.timedelta(days=rng.randint(-1, 5))
        # One patient holds many of the stays, as a hot key would.
        patient = "HOT" if rng.random() < 0.4 else f"P{rng.randint(0, 20)}"
        rows.append((f"S{i:04d}", patient, adm, dis))
    df = spark.createDataFrame(rows, "stay_id string, patient_id string, admission_date date, discharge_date date")
    got = {r["stay_id"]: (r["previous_stay_id"], r["days_since_last_discharge"])
           for r in stay_history(df).collect()}
    assert got == _brute(rows)


def test_imputation_edge_cases(spark):
    from carepath.operators.quantiles import impute_median, impute_mode, standardize

    # Made-up rows: even count for the median, a tie for the mode, an all-NULL
    # column, a NaN, and the text 'None' (a value, not a missing one).
    rows = [(1.0, "b", None, "None"), (2.0, "a", None, "x"), (3.0, "b", None, None),
            (10.0, "a", None, "x"), (None, None, None, None), (float("nan"), "c", None, "None")]
    df = spark.createDataFrame(rows, "v double, t string, empty double, w string")
    filled, med = impute_median(df, ["v", "empty"])
    assert med == {"v": 2.5, "empty": None}
    vals = [r["v"] for r in filled.collect()]
    # NaN counts as missing, as NULL does.
    assert vals[4] == 2.5 and vals[5] == 2.5
    filled, mode = impute_mode(df, ["t", "w"])
    assert mode == {"t": "a", "w": "None"}
    const = spark.createDataFrame([(4.0,), (4.0,)], "c double")
    z, _ = standardize(const, ["c"])
    assert [r["c"] for r in z.collect()] == [0.0, 0.0]

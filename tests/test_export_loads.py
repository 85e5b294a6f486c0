"""CSV exports: every character survives, bad values are put aside, and the table gains columns."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from glob import glob

import pytest

from carepath.plans.export_loads import COLUMN_ORDER, load_exports
from carepath.sources import io


def test_exports_with_odd_text_and_values(spark, scratch_dir):
    # Made-up text that CSV files easily damage, and values that do not fit.
    odd = ['a "quoted", text', " spaces ", "line\nbreak", "crlf\r\nbreak", "cr\rbreak", "é \\ \t", "'", '"', "#x", " NA", "NULL"]
    first = "stay_id string, patient_id string, admission_date string, discharge_date string, length_of_stay string, admission_type string, discharge_disposition string, admission_source string"
    old = [(f"s{k}", "NA", "2024-01-02", None, "3", text, "", None) for k, text in enumerate(odd)]
    old += [old[0], ("bad1", "p", "2024-13-01", None, "x", "a", "b", "c"), ("bad2", "p", None, None, "1", "a", "b", "c")]
    io.write_csv(spark.createDataFrame(old, first).coalesce(1), f"{scratch_dir}/old")
    new = [("n1", "p", "2024-05-06", "2024-05-07", "1", "a", "None", "NaN", "7", "12.50", "0", "null", "1"), ("s0", "other", "2024-01-02", None, "1", "a", "b", "c", "7", "1", "0", "r", "1")]
    io.write_csv(spark.createDataFrame(new, first + ", n_inpatient string, billing_amount string, n_emergency string, room_number string, n_outpatient string"), f"{scratch_dir}/new")
    files = [f"{scratch_dir}/old", f"{scratch_dir}/new"]
    day = dt.date(2024, 1, 2)
    expected = {f"s{k}": (f"s{k}", "NA", day, None, 3, None, None, None, text, None, None, None, None) for k, text in enumerate(odd)}
    expected["n1"] = ("n1", "p", dt.date(2024, 5, 6), dt.date(2024, 5, 7), 1, 1, 7, 0, "a", None, None, None, Decimal("12.50"))
    for _ in range(2):  # the second load changes nothing
        table = load_exports(spark, files, f"{scratch_dir}/out")
        assert table.columns == list(COLUMN_ORDER)
        assert sorted(tuple(r) for r in table.collect()) == sorted(expected.values())
    reports = [[json.loads(line) for path in sorted(glob(f"{folder}/part-*")) for line in open(path)] for folder in sorted(glob(f"{scratch_dir}/out/reports/*"))]
    counts = [[(r["processed"], r["inserted"], r["rejected"]) for r in report] for report in reports]
    assert counts == [[(14, 11, 2), (2, 1, 0)], [(14, 0, 2), (2, 0, 0)]]
    rejected = spark.read.parquet(f"{scratch_dir}/out/rejected").distinct().collect()
    assert {r.stay_id: r.misfits for r in rejected} == {"bad1": ["admission_date", "length_of_stay"], "bad2": ["admission_date"]}


def test_a_file_without_required_columns_is_an_error(spark, scratch_dir):
    io.write_csv(spark.createDataFrame([("s1", "p1")], "stay_id string, patient_id string"), f"{scratch_dir}/file")
    with pytest.raises(ValueError, match="lacks admission_date"):
        load_exports(spark, [f"{scratch_dir}/file"], f"{scratch_dir}/out")


def test_values_that_do_not_fit_are_an_error(spark, scratch_dir):
    rows = spark.createDataFrame([("p1", "forty")], "patient_id string, age string")
    with pytest.raises(ValueError, match="age"):
        io.write_table(rows, "patients", f"{scratch_dir}/patients")
    io.write_table(rows.drop("age"), "patients", f"{scratch_dir}/patients")
    with pytest.raises(ValueError, match="another type"):
        io.add_columns(spark, f"{scratch_dir}/patients", "age string")

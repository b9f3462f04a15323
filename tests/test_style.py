"""Index mixes of schemes: known mixes are found again, and no small shift of shares comes closer."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fundmart import jobs
from fundmart.plans.style import nearest_mix, scheme_style_mix


def test_no_other_mix_is_nearer():
    draw = np.random.default_rng(4)
    for n in range(1, 9):
        for _ in range(20):
            gaps = draw.normal(size=(60, n)) + draw.normal(size=(60, 1)) * draw.choice([0, 3])
            shares = nearest_mix(gaps)
            assert (shares >= 0).all() and shares.sum() == pytest.approx(1)
            best = np.linalg.norm(gaps @ shares)
            for other in np.vstack([np.eye(n), draw.dirichlet(np.ones(n), 30)]):
                for step in (1e-3, 0.1, 1):
                    assert np.linalg.norm(gaps @ (shares + step * (other - shares))) >= best - 1e-9


def test_known_mix_is_found_again(spark):
    first, draw = dt.date(2023, 1, 6), np.random.default_rng(2)
    growth = 1 + draw.normal(0, 0.02, size=(80, 3))
    mixed = 1 + (growth - 1) @ [0.7, 0.0, 0.3]
    days = [first + dt.timedelta(7 * n) for n in range(81)]
    closes = [(day, f"i{k}", float(v)) for k in range(3) for day, v in zip(days, np.r_[1, np.cumprod(growth[:, k])], strict=True)]
    closes += [(days[3] + dt.timedelta(1), "i0", float("nan")), (days[4] + dt.timedelta(1), "i1", None)]
    navs = [(code, day, float(v)) for code, least in ((1, 0), (2, 40)) for day, v in list(zip(days, np.r_[1, np.cumprod(mixed)] * 7, strict=True))[least:]]
    found = scheme_style_mix(
        spark.createDataFrame(navs, "amfi_code long, date date, nav double"), spark.createDataFrame(closes, "date date, index_name string, close_value double")
    ).collect()
    assert {(row.amfi_code, row.index_name): round(row.weight_pct, 6) for row in found} == {(1, "i0"): 70.0, (1, "i1"): 0.0, (1, "i2"): 30.0}
    assert {row.n_weeks for row in found} == {80} and all(row.tracking_error_pct < 1e-6 for row in found)


def test_every_scheme_with_a_year_of_weeks_has_a_mix(spark, odd_dir):
    found = jobs.scheme_style_mix(spark, odd_dir).collect()
    total: dict[int, float] = {}
    for row in found:
        assert row.weight_pct >= 0 and row.n_weeks >= 52
        total[row.amfi_code] = total.get(row.amfi_code, 0) + row.weight_pct
    assert total and all(value == pytest.approx(100) for value in total.values())

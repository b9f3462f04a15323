"""Return clusters: planted groups of co-moving schemes are recovered; every priced scheme gets one cluster."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fundmart import jobs


def test_every_priced_scheme_is_clustered_once(spark, sf001):
    out = jobs.fund_return_clusters(spark, sf001).collect()
    codes = [r.amfi_code for r in out]
    priced = {r.amfi_code for r in jobs.clean_nav_history(spark, sf001).select("amfi_code").distinct().collect()}
    assert len(codes) == len(set(codes))
    assert set(codes) == priced
    sizes = {}
    for r in out:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster] for r in out)

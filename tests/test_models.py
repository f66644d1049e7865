"""Store clusters and anomaly scores against brute-force recomputation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from shrinklens import jobs


def test_clusters_are_repeatable(spark, sf001):
    a = jobs.store_loss_clusters(spark, sf001, k=2).toPandas().sort_values("store_id").reset_index(drop=True)
    b = jobs.store_loss_clusters(spark, sf001, k=2).toPandas().sort_values("store_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)

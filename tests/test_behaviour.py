"""Episodes, recent behaviour, subtotals, stored summaries and break points, against naive versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from payrisk.jobs.chain import Chain
from payrisk.operators.summaries import compare_deliveries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _cost(groups, cuts, penalty):
    total = penalty * len(cuts)
    for a, b in zip([0, *cuts], [*cuts, len(groups)]):
        values = [v for group in groups[a:b] for v in group]
        mean = sum(values) / len(values)
        total += sum((v - mean) ** 2 for v in values)
    return total


def test_copies_count_when_deliveries_are_compared(spark, data_dir):
    bills = Chain(spark, f"{data_dir}/odd").raw_payments
    later = bills.unionByName(bills.where("delay_days > 100")).where("due_date > '2017-06-30'")
    changes = compare_deliveries(bills, later)
    assert changes.agg(F.sum(F.expr("later_copies - earlier_copies"))).first()[0] == later.count() - bills.count()
    assert {r.change for r in changes.select("change").distinct().collect()} == {"removed", "recounted"}
    assert compare_deliveries(bills, bills).isEmpty()

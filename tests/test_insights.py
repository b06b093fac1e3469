"""Watchlist, industries, source groups, the learned risk and the published files."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from payrisk.jobs import publication
from payrisk.operators.grouping import MEASURES, group_sources
from payrisk.schemas import SRC


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _measures(spark, rows):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)],
                                 f"{SRC} int, " + ", ".join(f"{m} double" for m in MEASURES))


@pytest.mark.parametrize("k", [1, 3, 5])
def test_every_source_is_nearest_to_its_own_group(spark, k):
    rng = random.Random(k)
    rows = [[rng.gauss(3 * (i % 3), 1) for _ in range(5)] + [rng.random()] for i in range(40)]
    groups = {r[SRC]: r["group_id"] for r in group_sources(_measures(spark, rows), k).collect()}
    assert set(groups.values()) == set(range(1, k + 1))
    columns = list(zip(*rows))
    mean = [sum(c) / len(c) for c in columns]
    sd = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, mean)]
    z = [[(x - m) / s for x, m, s in zip(r, mean, sd)] for r in rows]
    members = defaultdict(list)
    for i, g in groups.items():
        members[g].append(i)
    centre = {g: [sum(z[i][d] for i in m) / len(m) for d in range(6)] for g, m in members.items()}
    for i, g in groups.items():
        assert all(math.dist(z[i], centre[g]) <= math.dist(z[i], c) + 1e-6 for c in centre.values())
    auc = [sum(rows[i][5] for i in members[g]) / len(members[g]) for g in sorted(members)]
    assert all(a >= b for a, b in itertools.pairwise(auc))


def test_fewer_distinct_sources_than_groups(spark):
    same, other = [1, 2, 3, 4, 5, 0.9], [1, 2, 3, 4, 5, 0.4]
    got = group_sources(_measures(spark, [other, same, same]), 3)
    assert {r[SRC]: r["group_id"] for r in got.collect()} == {0: 2, 1: 1, 2: 1}
    assert group_sources(_measures(spark, []), 3).count() == 0


def test_published_files_name_sources_by_codename(spark, small, tmp_path):
    got = publication.figure_publication(spark, small, str(tmp_path / "figures"))
    assert got.groupBy("figure", SRC, "series", "point").count().where("count > 1").isEmpty()
    shown = {r["figure"]: r["count"] for r in got.groupBy("figure").count().collect()}
    for figure in ("roc_curve", "f1_curve", "best_threshold", "story", "severity"):
        file = spark.read.option("header", True).csv(str(tmp_path / "figures" / figure))
        assert file.columns[0] == "codename" and SRC not in file.columns
        assert file.count() == shown.get(figure, 0)
        assert file.where("codename IS NULL").isEmpty()
    reports = publication.report_publication(spark, small, str(tmp_path / "reports"))
    for r in reports.collect():
        stored = spark.read.parquet(r["path"])
        assert stored.count() == r["rows"] and SRC not in stored.columns

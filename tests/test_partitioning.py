"""Results other than fitted models do not depend on how the input is partitioned."""

import pytest
from postscope.operators import quality as Q
from postscope.plans.tables import raw_posts


@pytest.mark.parametrize("op", [Q.duplicate_posts_report, Q.cleaning_audit, Q.ingest_quality_report], ids=lambda f: f.__name__)
def test_raw_operators_ignore_partitioning(spark, data_root, op):
    raw = raw_posts(spark, f"{data_root}/odd")
    a, b = op(raw), op(raw.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

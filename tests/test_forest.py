"""Survival forest: hard votes against per-tree scoring, soft votes, exports."""

from __future__ import annotations

import pytest
from quarry.operators import passengers as P
from quarry.plans import passengers as J


def test_training_records_can_keep_their_label(spark, small, tmp_path):
    with_label = J.training_records_export(spark, small, str(tmp_path), keep_label=True).collect()
    assert with_label and all(", survived -> " in r.record for r in with_label)

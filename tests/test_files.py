"""File sources and sinks: exact round trips through text and JSON files."""

from __future__ import annotations

import re
from quarry.plans import projects as PJ
from quarry.plans import text as T
from quarry.sources.json_lines import infer_json


def test_json_inference_fallback_matches(spark, small, monkeypatch):
    import quarry.sources.json_lines as JL

    lines = PJ.project_lines(spark, small).select("value")
    direct = infer_json(spark, lines)

    def unavailable(*args, **kwargs):
        raise TypeError("no JVM access")

    monkeypatch.setattr(JL, "DataFrame", unavailable)
    fallback = JL.infer_json(spark, lines)
    assert fallback.schema == direct.schema
    key = ["countryname", "id", "lendprojectcost"]
    assert sorted(fallback.select(*key).collect(), key=repr) == sorted(direct.select(*key).collect(), key=repr)

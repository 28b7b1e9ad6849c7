"""Fitting few cells must not shuffle in every pass."""

from __future__ import annotations

import uuid

import pytest

from ledgerlens.llm import source_mixing


def test_more_passes_over_few_cells_bring_no_more_shuffles(spark, monkeypatch):
    cells = spark.createDataFrame([("a", "x", 30), ("a", "y", 10), ("b", "x", 5), ("b", "y", 55)], "source string, lang string, tokens long")
    targets = {name: source_mixing.tempered(cells, name, 0.5) for name in ("source", "lang")}
    monkeypatch.setattr(source_mixing, "TOLERANCE", -1.0)
    context, shuffles = spark.sparkContext, []
    for passes in (1, 4):
        monkeypatch.setattr(source_mixing, "PASSES", passes)
        group = uuid.uuid4().hex
        context.setJobGroup(group, "fitting")
        with pytest.warns(UserWarning, match="passes"):
            fitted = source_mixing.rake(cells, targets).collect()
        tracker = context.statusTracker()
        shuffles.append(sum(len(tracker.getJobInfo(job).stageIds) > 1 for job in tracker.getJobIdsForGroup(group)))
        context.setLocalProperty("spark.jobGroup.id", None)
    assert shuffles[1] - shuffles[0] < 3  # three more passes
    assert sum(row.weight for row in fitted) == pytest.approx(1)

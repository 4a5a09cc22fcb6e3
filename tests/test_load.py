"""Staging loads, seeds, insert-if-absent and previews."""

from __future__ import annotations

import tempfile

import pytest


def test_csv_seed_keeps_padding_and_skips_bom(spark):
    from cadence.schemas import STATE_CODES
    from cadence.sources.tables import read_seed

    folder = tempfile.mkdtemp(prefix="cadence-csv-")
    with open(f"{folder}/state_codes.csv", "w", encoding="utf-8-sig") as f:
        f.write("stateCode,stateName\nAK,Alaska\nDC ,District of Columbia\n")
    rows = read_seed(spark, f"{folder}/state_codes.csv", STATE_CODES).collect()
    assert [(r.stateCode, r.stateName) for r in rows] == [("AK", "Alaska"), ("DC ", "District of Columbia")]

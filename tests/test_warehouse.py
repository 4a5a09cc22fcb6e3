"""The warehouse refresh: one job from lake files (or topic messages) to the
wide view; a rerun without new input changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from cadence.session import exclusive_run

AS_OF = dt.date(2024, 3, 31)
LAKE = {"listen_events": "lake_listens", "page_view_events": "lake_page_views", "auth_events": "lake_auth"}


def test_a_second_run_learns_who_holds_the_lock(spark, tmp_path):
    lock = str(tmp_path / "refresh.lock")
    with exclusive_run(spark, lock):
        with pytest.raises(RuntimeError, match=r"started by \S+ at \d{4}-\d\d-\d\d"), exclusive_run(spark, lock):
            pass
    with exclusive_run(spark, lock):
        pass

"""Tests for the SCD Type 2 product history with late-arriving rows, duplicates and crash recovery."""

from datetime import timedelta

import pytest

from gleanery.jobs.product_history import ProductHistory
from tests.examples import NOW, payload
from tests.support import make_df, values


def make_price_fetch(seq, day_offset, price, code="1"):
    return payload(seq, code, label=f"{price},00 € / kg") | {
        "fetched_at": NOW + timedelta(days=day_offset)
    }


def test_merge_splits_version_on_late_row_and_stores_only_changes(
    spark, tmp_path, stop_once
):
    history = ProductHistory(spark, str(tmp_path))
    assert values(history.versions()) == []
    initial_rows = [
        make_price_fetch(1, 0, 3),
        make_price_fetch(2, 1, 4),
        make_price_fetch(3, 3, 4),
        make_price_fetch(4, 0, 9, "01"),
        payload(5, "1", {}),
    ]
    history.merge(make_df(spark, "fetch_log", initial_rows))

    late_df = make_df(
        spark,
        "fetch_log",
        [initial_rows[3], make_price_fetch(6, 2, 5), make_price_fetch(7, 4, 4)],
    )
    stop_once("versions")
    with pytest.raises(InterruptedError):
        history.merge(late_df)
    assert values(history.merge(late_df), "code", "version_no") == [
        ("1", 2),
        ("1", 3),
        ("1", 4),
    ]
    assert values(history.merge(late_df)) == []

    days = [NOW + timedelta(days=day_offset) for day_offset in range(4)]
    assert values(
        history.versions(), "code", "valid_from", "valid_to", "observations", "price_kg"
    ) == [
        ("01", days[0], None, 1, 9),
        ("1", days[0], days[1], 1, 3),
        ("1", days[1], days[2], 1, 4),
        ("1", days[2], days[3], 1, 5),
        ("1", days[3], None, 2, 4),
    ]

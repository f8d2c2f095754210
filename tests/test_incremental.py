from datetime import date, datetime

import pytest
from shopstrata.plans.catalogue import product_history, snapshot_as_of
from tests.support import as_rows, sorted_rows, write_extract

DAY_1, DAY_2, DAY_3, DAY_4 = (datetime(2024, 1, day) for day in (1, 2, 3, 4))


def update(update_id, changed_at, order_id, status, purchased_at):
    return update_id, changed_at, DAY_4, order_id, "c1", status, purchased_at


def test_new_load_preserves_earlier_snapshots(spark, lake, tmp_path):
    loads = [(DAY_1, "p1"), (DAY_1, "p2")]
    snapshot_as_of(spark, write_extract(tmp_path / "a", product_loads=loads), lake.root)
    updated_dir = write_extract(tmp_path / "b", product_loads=[*loads, (DAY_3, "p2")])
    result = snapshot_as_of(
        spark, updated_dir, lake.root, moments=[str(DAY_2), str(DAY_3)]
    )
    assert sorted_rows(result.select("as_of", "product_id")) == [
        (DAY_2, "p1"),
        (DAY_2, "p2"),
        (DAY_3, "p2"),
    ]


def test_reinserted_product_starts_new_validity_period(spark, tmp_path):
    loads = [
        (DAY_1, "p1", None, "40"),
        (DAY_2, "p1", None, "40.0"),
        (DAY_3, None),
        (DAY_4, "p1", None, "40"),
    ]
    history = product_history(spark, write_extract(tmp_path, product_loads=loads))
    assert sorted(as_rows(history.select("valid_from", "valid_to"))) == [
        (DAY_1, DAY_3),
        (DAY_4, None),
    ]


@pytest.mark.parametrize("late_row", [(DAY_2, "back-filled"), (DAY_3, "late")])
def test_rejects_load_that_rewrites_history(spark, lake, tmp_path, late_row):
    loads = [(DAY_1, "p1"), (DAY_3, "p2")]
    snapshot_as_of(spark, write_extract(tmp_path / "a", product_loads=loads), lake.root)
    with pytest.raises(ValueError, match=str(late_row[0])):
        snapshot_as_of(
            spark,
            write_extract(tmp_path / "b", product_loads=[*loads, late_row]),
            lake.root,
        )

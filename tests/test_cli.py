from datetime import datetime

import pytest

from shopstrata.cli import main
from tests.support import sorted_rows, write_csv_sources, write_extract


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Track monthly items" in capsys.readouterr().out


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])


def test_maintenance_commands(spark, lake, tmp_path):
    customers = [("c1", "leaver"), ("c2", "stayer")]
    source_dir = write_csv_sources(tmp_path / "sources", {"raw_customers": customers})
    feed_dir = write_extract(
        tmp_path / "feed", erasure_requests=[(1, "leaver", datetime(2024, 1, 1))]
    )
    main(["refresh", source_dir, lake.root, "--single-line", "customers"])
    main(["erase", lake.root, f"{feed_dir}/erasure_requests.parquet"])
    main(["compact", lake.root])
    main(["keys", lake.root])
    main(["export", lake.root, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "dim_customers")).count() == 1
    assert sorted_rows(
        lake.read("keyed", "dim_customers").select("surrogate_key", "customer_id")
    ) == [
        (0, None),
        (1, "c2"),
    ]

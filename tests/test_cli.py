from homeledger.catalog import jobs
from homeledger.cli import main
from homeledger.sources.stored import StoredTable
from tests.compare import collect_tuples
from tests.markets import build_four_day_market


def test_every_job_is_listed_with_a_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_refresh_then_run_job_from_refreshed_tables(spark, tmp_path, capsys):
    output = tmp_path / "warehouse"
    path_args = [
        "--sources",
        build_four_day_market().write(tmp_path / "landed"),
        "--output",
        str(output),
    ]
    main(
        [
            "refresh",
            *path_args,
            "--run-id",
            "nightly",
            "--url-prefix",
            "https://homes.invalid/",
        ]
    )
    assert capsys.readouterr().out.count("success") == 9
    homes_added = StoredTable(spark, f"{output}/reporting/homes_added").read()
    assert ("nightly", "https://homes.invalid/102/") in collect_tuples(
        homes_added, "dbt_job_id", "lookup_link"
    )

    main(
        [
            "run",
            "candidate_pairs",
            *path_args,
            "--from-refresh",
            "--option",
            "max_km=0.1",
        ]
    )
    pairs = StoredTable(spark, f"{output}/results/candidate_pairs").read()
    assert collect_tuples(pairs, "first_duplicate", "verdict") == [
        ("100", "same"),
        ("801", "distinct"),
    ]

import json


def test_cli_load_and_report(spark, scratch, data_root, capsys):
    from tidemark.__main__ import main

    source = str(data_root / "sf0.001")
    spark.read.parquet(f"{source}/member_list_history.parquet").write.parquet(f"{scratch}/members")
    assert main(["load", "members", "--source-dir", source, "--target", f"{scratch}/members",
                 "--at", "2024-01-01T00:00:00+00:00"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["appended"] > 0
    main(["load", "members", "--source-dir", source, "--target", f"{scratch}/members",
          "--at", "2024-01-02T00:00:00+00:00"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["appended"] == 0
    main(["report", "vertical_near_misses", "--source-dir", source, "--out", f"{scratch}/near"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"] >= 0
    main(["refresh-timesheets", "--source-dir", source, "--targets-root", f"{scratch}/verticals"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["targets"]
    assert len(report) == 9 and all(r["error"] is None for r in report)

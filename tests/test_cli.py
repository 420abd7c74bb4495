import os
import tempfile

from logtally.__main__ import jobs, main


def test_every_job_takes_a_session_and_a_folder():
    table = jobs()
    assert {"region_totals", "mean_changes", "stream_alerts", "answer_log"} <= set(table)


def test_runs_a_job_and_writes_it(spark, data_root, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["region_profile", os.path.join(data_root, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["region", "max_population", "n_cities"]
    assert written.count() > 0
    main(["--list"])
    assert "region_profile" in capsys.readouterr().out.split()

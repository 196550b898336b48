"""The command line runs a job from an input folder into an output folder."""

import os
import tempfile

import pytest

from conftest import data_root
from retailfold.__main__ import main
from retailfold.session import DEFAULTS


@pytest.fixture()
def restored_conf(spark):
    """The command line applies its defaults to the running session; put the test settings back after."""
    keys = [k for k in [*DEFAULTS, "spark.retailfold.output.dir"] if spark.conf.isModifiable(k) or k.startswith("spark.retailfold.")]
    saved = {k: spark.conf.get(k, None) for k in keys}
    yield
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "fan_chart" in out and "stream_purchase_ingest" in out


def test_job_writes_its_table(spark, restored_conf):
    out = tempfile.mkdtemp(prefix="retailfold-cli-")
    data_dir = os.path.join(data_root(), "sf0.01")
    assert main(["nps", "--input", data_dir, "--output", out, "--shuffle-partitions", "8"]) == 0
    (row,) = spark.read.parquet(os.path.join(out, "nps")).collect()
    assert row.total > 0
    assert main(["fan_chart", "--input", data_dir, "--output", out, "--shuffle-partitions", "8"]) == 0
    assert spark.read.parquet(os.path.join(out, "fan_chart")).count() > 0


def test_parameters_reach_the_job(spark, restored_conf):
    out = tempfile.mkdtemp(prefix="retailfold-cli-")
    where = ["--input", os.path.join(data_root(), "sf0.001"), "--output", out, "--shuffle-partitions", "8"]
    assert main(["z_chart", "--set", "year=2019", *where]) == 0
    assert {r.sa_month[:4] for r in spark.read.parquet(os.path.join(out, "z_chart")).collect()} == {"2019"}
    with pytest.raises(SystemExit):
        main(["z_chart", "--set", "month=1", *where])


def test_published_tables_are_written_once(spark, restored_conf):
    out = tempfile.mkdtemp(prefix="retailfold-cli-")
    where = ["--input", os.path.join(data_root(), "sf0.001"), "--output", out, "--shuffle-partitions", "8"]
    assert main(["clean_people", *where]) == 0
    assert sorted(os.listdir(out)) == ["people_clean"]

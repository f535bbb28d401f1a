import os

from starloom.__main__ import main
from starloom.plans.analyses import REPORTS

ROWS = [("1", "1", "P1", "2", "2020-03-03"), ("1", "1", "P2", "1", "2020-03-03"),
        ("2", "2", "P4", "3", "2017-05-09"), ("3", "3", "P1", "1", "2020-11-30")]


def test_command_line_job(spark, capsys):
    main(["job", "store_dim", "--data", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
          "--rows", "3"])
    out = capsys.readouterr().out
    assert "store_id" in out and "store_name" in out

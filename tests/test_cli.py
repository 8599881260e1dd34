"""The command line runs the batch job, the directory job and a stored-table ranking."""

import contextlib
import io

from footfall.__main__ import main
from tests.test_golden_fixture import LOG_0629, LOG_0630, LOG_OUTSIDE, LOOKUP, WATCHLIST


def run(argv):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        code = main(argv)
    return code, out.getvalue()


def test_rollups_directory_and_top(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "log20170629.csv").write_text(LOG_0629)
    (logs / "log20170630.csv").write_text(LOG_0630)
    (logs / "log20090101.csv").write_text(LOG_OUTSIDE)
    (tmp_path / "watchlist.csv").write_text(WATCHLIST)
    (tmp_path / "lookup.txt").write_bytes(LOOKUP.encode("iso-8859-1"))
    store, directory = str(tmp_path / "store"), str(tmp_path / "directory")

    code, text = run(["rollups", "--logs", str(logs), "--watchlist", str(tmp_path / "watchlist.csv"), "--store", store])
    assert code == 0 and "uniques_hourly" in text
    code, text = run(["directory", "--lookup", str(tmp_path / "lookup.txt"), "--store", directory])
    assert code == 0 and "3 companies" in text
    code, text = run(["top", "--store", store, "--directory", directory, "--start", "2017-06-29 00:00", "--end", "2017-06-30 00:00"])
    lines = [line for line in text.splitlines() if line.startswith("|") and "rank" not in line]
    assert [line.split("|")[3].strip() for line in lines] == ["0000000001", "0000000002"]
    assert run(["report", "no_such_report", "--tables", str(tmp_path)])[0] == 2

"""The command-line runner lists queries, runs one and writes the report job."""

from __future__ import annotations

import os
import shutil

from revlens.__main__ import main
from revlens.streaming import jobs


def test_stream_command_processes_available_files(spark, data_root, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    source = os.path.join(scratch, "src")
    os.makedirs(source)
    shutil.copyfile(f"{data_root}/odd/checkins.parquet", os.path.join(source, "checkins.parquet"))
    assert main(["stream", "checkin_daily_counts", "--source", source, "--table", table, "--checkpoint", ckpt]) == 0
    assert jobs.read_checkin_daily_counts(spark, table).count() > 0

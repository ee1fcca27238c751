"""Test that data loss in saved outputs is detected."""

from pathlib import Path

import pytest

from tests.builders import trade, write_register
from tests.comparing import assert_same_rows
from tidemark import Monitor
from tidemark.jobs.monitoring import MonitoringRun


def test_missing_file_is_detected_and_rebuilt_and_truncated_file_fails_summary(
    spark, tmp_path, output
):
    holders = [(str(i), None) for i in range(20)]
    data_dir = write_register(
        tmp_path / "in",
        ledger=[trade(holder_id=holder) for holder, _ in holders],
        holders=holders,
    )
    run = MonitoringRun(Monitor.from_folder(spark, data_dir), output).prepare()

    def get_largest_part_file() -> Path:
        return max(
            Path(output.path, "segments").glob("part-*.csv"),
            key=lambda file: file.stat().st_size,
        )

    get_largest_part_file().unlink()
    with pytest.raises(FileNotFoundError, match="lost a file"):
        run.detection()
    assert run.run() == ["segmentation", "detection"]
    assert_same_rows(
        run.outputs.summary().filter("row_count > 0"),
        [("profiles", 20, 20), ("segments", 20, 20)],
    )

    # Without a checksum file, as on an object store, only the row count reveals the truncation.
    truncated_file = get_largest_part_file()
    truncated_file.write_text(
        "".join(truncated_file.read_text().splitlines(keepends=True)[:-1])
    )
    truncated_file.with_name(f".{truncated_file.name}.crc").unlink()
    with pytest.raises(Exception, match="segments no longer has the 20 rows"):
        run.outputs.summary().collect()

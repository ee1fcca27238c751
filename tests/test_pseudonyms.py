"""Test that pseudonymising a register masks holder identities without changing results."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import trade, write_register
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
    count_shuffled_rows,
)
from tidemark import Monitor
from tidemark.cli import main
from tidemark.jobs import pseudonyms
from tidemark.session import run_concurrently
from tidemark.sources.schemas import TABLES

# Dummy value for testing only.
SECRET = "not a real secret é"


def expected_pseudonym(column: str, value: str | None) -> str | None:
    return (
        None
        if value is None
        else hashlib.sha256(f"{SECRET}|{column}|{value}".encode()).hexdigest()
    )


def test_pseudonymised_copy_preserves_alerts_and_does_not_leak_secret(
    spark, awkward_dir, output, tmp_path, monkeypatch
):
    plans = []
    original_pseudonymise = pseudonyms.pseudonymise

    def pseudonymise_and_capture_plan(*args):
        plans.append(get_query_plan(original_pseudonymise(*args)))
        return original_pseudonymise(*args)

    monkeypatch.setattr(pseudonyms, "pseudonymise", pseudonymise_and_capture_plan)
    (tmp_path / "secret").write_text(f"{SECRET}\n", encoding="utf-8")
    command = [
        "pseudonymise",
        "--input",
        awkward_dir,
        "--output",
        output.path,
        "--secret-file",
        f"{tmp_path}/secret",
    ]
    main(command)
    assert len(plans) == len(TABLES) and not any(
        "real secret" in plan for plan in plans
    )
    assert not any(
        b"real secret" in file.read_bytes()
        for file in Path(output.path).rglob("*")
        if file.is_file()
    )

    for name in TABLES:
        original, pseudonymised = (
            pq.read_table(f"{folder}/{name}.parquet").to_pydict()
            for folder in (awkward_dir, output)
        )
        for column in set(pseudonyms.ID_COLUMNS) & set(original):
            original[column] = [
                expected_pseudonym(column, value) for value in original[column]
            ]
        assert set(pseudonymised.pop("remarks", [])) <= {
            "DIVIDEND",
            "MIGRAT",
            "SIDEPOCKET",
            "SP",
            None,
        }
        original.pop("remarks", None)
        assert sorted(map(repr, zip(*pseudonymised.values()))) == sorted(
            map(repr, zip(*original.values()))
        )

    def collect_alerts(folder) -> list[tuple]:
        alerts_df = Monitor.from_folder(spark, str(folder)).alerts()
        return to_sorted_rows(
            alerts_df.select("holder_id", *alerts_df.drop("holder_id").columns)
        )

    before, after = run_concurrently(
        spark, lambda: collect_alerts(awkward_dir), lambda: collect_alerts(output)
    )
    assert before
    assert_same_rows(
        after,
        [(expected_pseudonym("holder_id", holder), *rest) for holder, *rest in before],
    )

    with pytest.raises(FileExistsError):
        main(command)


def test_only_corrected_and_unknown_holder_trades_are_shuffled(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    holder_ids = [
        "unknown",
        "unknown",
        None,
        None,
        *(f"H{i % 500}" for i in range(2000)),
    ]
    data_dir = write_register(
        tmp_path,
        ledger=[
            trade(txn_id=str(i), holder_id=holder_id)
            for i, holder_id in enumerate(holder_ids)
        ],
        holders=[(f"H{i}",) for i in range(500)],
        corrections=list(enumerate(["0", "2", "4", "4", "never booked", None])),
    )
    actual = pseudonyms.pseudonymised_register(spark, data_dir, SECRET)
    assert 0 < count_shuffled_rows("trade_date", actual) < 100

    correction_counts = {0: 1, 2: 1, 4: 2}
    expected = [
        (expected_pseudonym("txn_id", str(i)), i >= 4, correction_counts.get(i, 0))
        for i in range(len(holder_ids))
    ]
    assert_same_rows(
        actual.select("txn_id", "registered", "correction_count"), expected
    )

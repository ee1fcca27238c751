"""Test that only affected trades are shuffled when the corrections table is too large to broadcast."""

from tests.builders import create_dataframe, trade
from tests.comparing import assert_same_rows, count_shuffled_rows
from tidemark.operators.corrections import correct_ledger


def test_trades_without_a_correction_are_not_shuffled(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    txn_ids = [None, "7", *map(str, range(2000))]
    ledger_df = create_dataframe(
        spark, "ledger", [trade(txn_id=txn_id) for txn_id in txn_ids]
    )
    corrections_df = create_dataframe(
        spark,
        "corrections",
        [(1, "7", 5.0), (2, "7", 6.0), (3, None, 8.0), (4, "never booked", 9.0)],
    )
    corrected_df = correct_ledger(ledger_df, corrections_df)
    assert 0 < count_shuffled_rows("trade_date", corrected_df) < 100

    expected = [
        (txn_id, 6.0 if txn_id == "7" else 100.0, txn_id == "7") for txn_id in txn_ids
    ]
    assert_same_rows(
        corrected_df.select("txn_id", "settlement_amount", "corrected"), expected
    )

"""Test that validation shuffles full rows only when they fail a check."""

import math

from tests.builders import create_dataframe, trade
from tests.comparing import assert_same_rows, count_shuffled_rows
from tidemark.operators.validation import find_violations


def test_valid_rows_are_not_shuffled_in_full(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicate_rows = [
        trade(amount=zero, txn_id="thrice", units_allotted=math.nan)
        for zero in (0.0, -0.0, 0.0)
    ]

    # Hashing skips nulls, so these two distinct rows produce a hash collision.
    colliding_rows = [
        trade(txn_id="alike", units_confirmed=1.0),
        trade(txn_id="alike", units_allotted=1.0),
    ]
    invalid_rows = [
        *duplicate_rows,
        *colliding_rows,
        trade(holder_id=None),
        trade(holder_id="other", fund_id="other"),
    ]
    tables = {
        "ledger": create_dataframe(
            spark, "ledger", [trade() for _ in range(2000)] + invalid_rows
        ),
        "holders": create_dataframe(spark, "holders", [("H",)]),
        "funds": create_dataframe(spark, "funds", [("F", "USD", 1)]),
    }
    violations_df = find_violations(tables, "ledger")
    assert 0 < count_shuffled_rows("trade_date", violations_df) < 100

    expected = {
        "missing_key": 1,
        "repeated_row": 2,
        "unknown_holder": 1,
        "unknown_fund": 1,
        "repeated_key": 5,
    }
    assert_same_rows(
        violations_df.groupBy("check_name").sum("failed_rows"), expected.items()
    )

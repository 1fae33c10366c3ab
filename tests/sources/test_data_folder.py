from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tests.support.compare import assert_same_rows, collect_rows


def test_replay_delivers_each_row_once_in_time_order(awkward):
    trades, step_count = awkward.table("trades"), 0
    for replayed in awkward.replay(["trades"], "transaction_from", min_steps=4):
        step_count += 1
        ((latest_ts,),) = collect_rows(
            replayed.table("trades").select(F.max("transaction_from"))
        )
        is_due = isnull("transaction_from") | (col("transaction_from") <= latest_ts)
        assert_same_rows(replayed.table("trades"), trades.filter(is_due))
    assert step_count == 4
    assert replayed.table("trades").count() == trades.count()

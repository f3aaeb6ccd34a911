"""What each card had done before each of its operations, as features for a fraud-scoring model.

Counts over the last hour, day or month are kept like a ledger: an operation adds to its card's totals when it
happens and takes the same amounts back once it is too old. Every feature is then a running total of such
entries, so one ordered pass serves all of them, and a busy card's pass is split by week. Most cards have few
operations a week, so the weeks' totals stay much smaller than the entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import seconds_between
from fraudmart.functions.sequences import running_totals, week_bucket, with_previous_row
from fraudmart.schemas import RESULT_REJECT

HOUR, DAY, MONTH = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(days=30)
TOTALS = ("operations", "rejects", "terminals", "amounts", "thousandths")


def card_activity_features(transactions: DataFrame) -> DataFrame:
    """One row per transaction with its card's earlier activity; time limits are inclusive, equal times go by trans_id.

    `new_terminal` is null without a terminal. `amount_ratio` compares the amount with the card's mean of the last
    30 days; it is null without an amount or where that mean is missing or zero.
    """
    # Visits to one terminal in order; transactions without a terminal form a group of their own.
    place = F.coalesce(F.concat(F.lit("@"), "terminal"), F.lit(""))
    visits = with_previous_row(transactions.select("trans_id", "card_num", "trans_date", "amt", "oper_result", "terminal", place.alias("place")),
                               ["card_num", "place"], ["trans_date", "trans_id"], week_bucket("trans_date"), ["trans_date"])

    visited, last_visit = F.col("terminal").isNotNull(), F.col("previous.trans_date")
    still_counted = F.coalesce(visited & (last_visit + F.lit(DAY) >= F.col("trans_date")), F.lit(False))
    rejected = F.coalesce(F.col("oper_result") == F.lit(RESULT_REJECT), F.lit(False)).cast("long")
    thousandths = (F.col("amt") * 1000).cast("long")
    has_amount = F.col("amt").isNotNull()

    def entry(time: Column, happens: bool = False, **amounts: Column | int) -> Column:
        """Changes of the card's totals; what grows old at some time still counts for operations at that time."""
        operation = F.struct("trans_id", "trans_date", "amt", F.when(visited, last_visit.isNull()).alias("new_terminal"))
        return F.struct(
            time.alias("time"), F.lit(not happens).alias("grows_old"), F.when(F.lit(happens), operation).alias("operation"),
            F.when(F.lit(happens), F.col("trans_date")).alias("last_date"),
            *[F.lit(amounts.get(name, 0)).cast("long").alias(name) for name in TOTALS])

    now = F.col("trans_date")
    entries = F.array_compact(F.array(
        entry(now, True, operations=1, rejects=rejected, terminals=(visited & ~still_counted).cast("long"),
              amounts=has_amount.cast("long"), thousandths=thousandths),
        entry(now + F.lit(HOUR), operations=-1),
        F.when(visited | (rejected > 0), entry(now + F.lit(DAY), rejects=-rejected, terminals=-visited.cast("long"))),
        # The last visit would take its terminal away while this one still counts.
        F.when(still_counted, entry(last_visit + F.lit(DAY), terminals=1)),
        F.when(has_amount, entry(now + F.lit(MONTH), amounts=-1, thousandths=-thousandths))))
    ledger = visits.select("card_num", F.inline(entries)).withColumn("id", F.col("operation.trans_id"))
    before = running_totals(ledger, ["card_num"], ["time", "grows_old", "id"], week_bucket("time"), TOTALS, ["last_date"])

    mean = F.col("thousandths") / F.when(F.col("amounts") > 0, F.col("amounts")) / 1000
    return before.where(~F.col("grows_old")).select("card_num", "operation.*", "last_date", *TOTALS).select(
        "trans_id", "card_num", "trans_date", seconds_between("last_date", "trans_date").cast("long").alias("seconds_since_last"),
        F.col("operations").alias("operations_1h"), F.col("rejects").alias("rejects_24h"), F.col("terminals").alias("terminals_24h"),
        "new_terminal", (F.col("amt").cast("double") / F.when(mean != 0, mean)).alias("amount_ratio"))

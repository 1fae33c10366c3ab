"""Message delivery statistics and offset gap detection per topic partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    expr,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

_PARTITION_KEY = ("topic", "partition_id")


def delivery_report(messages: DataFrame) -> DataFrame:
    """Report the message count, offset range, gaps and bytes per topic partition.

    Gaps are counted without sorting a partition. Offsets are packed into 64-bit bitmap words before the shuffle.
    A run of consecutive offsets starts at each set bit whose preceding bit is clear, and the gap count is the
    number of runs minus one.
    """
    value_bytes = zeroifnull(octet_length("msg_value"))
    bitmap_words = messages.groupBy(
        *_PARTITION_KEY, shiftright("msg_offset", 6).alias("word")
    ).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("present"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(value_bytes == 0).alias("empty_count"),
        F.sum(value_bytes).alias("value_bytes"),
        F.max("msg_timestamp").alias("last_sent"),
    )
    offset_mask = col("present")
    # The bit preceding a word's lowest bit is the sign bit of the previous word.
    carry_bits = bitmap_words.select(
        *_PARTITION_KEY,
        (col("word") + 1).alias("word"),
        shiftrightunsigned(offset_mask, 63).alias("carry")
    )
    preceding_bits = shiftleft(offset_mask, 1).bitwiseOR(zeroifnull("carry"))
    run_count = bit_count(offset_mask.bitwiseAND(bitwise_not(preceding_bits)))
    count = F.sum(bit_count(offset_mask))
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    return (
        bitmap_words.join(carry_bits, [*_PARTITION_KEY, "word"], "left")
        .groupBy(*_PARTITION_KEY)
        .agg(
            count.alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - count + 1).alias("missing_offsets"),
            (F.sum(run_count) - 1).alias("gap_count"),
            F.sum("empty_count").alias("empty_count"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("last_sent").alias("last_sent"),
        )
    )

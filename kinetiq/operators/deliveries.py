"""Reports on how delivered files arrived: re-deliveries, double records, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.functions.feature_names import NUM_FEATURES
from kinetiq.sources.landing import LINE_KEYS, ROW_KEYS

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def redeliveries(lines: DataFrame) -> DataFrame:
    """Per file: most deliveries of one line, repeated rows, whether copies agree, first/last arrival.

    Only files delivered more than once or holding doubly recorded rows are
    returned. Line texts are compared by two 64-bit hashes, so the shuffles
    carry 16 bytes per row instead of the whole line (a collision between
    different texts is vanishingly unlikely).
    """
    hashes = {"_a": F.xxhash64("line"), "_b": F.xxhash64(F.lit("again"), "line")}
    distinct_rows = lines.select(*ROW_KEYS, *[h.alias(n) for n, h in hashes.items()]).groupBy(*ROW_KEYS, *hashes).count()
    lowest, highest = [F.min(n).alias(f"{n}_low") for n in hashes], [F.max(n).alias(f"{n}_high") for n in hashes]
    per_arrival = distinct_rows.groupBy(*ROW_KEYS).agg(
        F.sum("count").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), *lowest, *highest
    )
    same = [F.min(f"{n}_low") == F.max(f"{n}_high") for n in hashes]
    per_line = per_arrival.groupBy(*LINE_KEYS).agg(
        F.count(F.lit(1)).alias("_arrivals"),
        (same[0] & same[1]).alias("_same"),
        F.sum("_rows").alias("_rows"),
        F.sum("_distinct").alias("_distinct"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    per_file = per_line.groupBy("file_name").agg(
        F.max("_arrivals").cast("long").alias("deliveries"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("repeated_rows"),
        F.bool_and("_same").alias("same_text"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_file.where((F.col("deliveries") > F.lit(1)) | (F.col("repeated_rows") > F.lit(0)))


def capture_date(file_name: F.Column) -> F.Column:
    """The third '/'-separated segment of the path when it is a valid yyyy-mm-dd date."""
    segment = F.try_element_at(F.split(file_name, "/"), F.lit(3))
    return F.when(
        segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(segment, "yyyy-MM-dd")
    )


def late_files(lines: DataFrame, limit_hours: float = 48.0) -> DataFrame:
    """Files whose first arrival came more than ``limit_hours`` after 00:00 UTC of the capture date."""
    per_file = lines.groupBy("file_name").agg(F.min("received_at").alias("first_received"))
    dated = per_file.withColumn("capture_date", capture_date(F.col("file_name"))).where(
        F.col("capture_date").isNotNull()
    )
    lateness = (
        F.unix_micros("first_received") - F.unix_date("capture_date").cast("long") * F.lit(MICROS_PER_DAY)
    ) / F.lit(float(MICROS_PER_HOUR))
    return dated.select(
        "file_name", "capture_date", "first_received", lateness.alias("lateness_hours")
    ).where(F.col("lateness_hours") > F.lit(float(limit_hours)))


def reject_summary(checked_lines: DataFrame) -> DataFrame:
    """Per file: kind, counted lines, accepted, rejected and rejected counts per reason."""
    reason = F.col("reason")
    return checked_lines.groupBy("file_name").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        F.count_if(reason == F.lit("field_count")).alias("field_count"),
        F.count_if(reason == F.lit("empty_key")).alias("empty_key"),
        F.count_if(reason == F.lit("bad_number")).alias("bad_number"),
    )


#: Positions that one long holds as bits.
_BITS = 63


def compare_with_loaded(accepted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file line, whether the rows loaded from it are there once and hold its key and features.

    Both tables have ``file_name, line_no, key, features``; ``accepted`` has
    every line once. Positions at which some copy differs are combined as bits,
    so that a line loaded very often is summed up before it is shuffled.
    """
    copies = loaded.groupBy(*LINE_KEYS, "key", "features").agg(F.count(F.lit(1)).alias("_copies"))
    lines = accepted.select(*LINE_KEYS, F.col("key").alias("_key"), F.col("features").alias("_line"))
    masks = [
        F.expr(
            f"aggregate(sequence({start}, {min(start + _BITS, NUM_FEATURES) - 1}), 0L, (bits, i) -> "
            f"if(coalesce(get(features, i) = _line[i], false), bits, bits | shiftleft(1L, i - {start})))"
        )
        for start in range(0, NUM_FEATURES, _BITS)
    ]
    both = F.col("_copies").isNotNull() & F.col("_line").isNotNull()
    compared = lines.join(copies, LINE_KEYS, "full").select(
        *LINE_KEYS,
        "_copies",
        F.col("_line").isNotNull().alias("_accepted"),
        F.when(both, F.coalesce(F.col("key") == F.col("_key"), F.lit(False))).alias("_same_key"),
        F.when(both, F.greatest(F.coalesce(F.size("features"), F.lit(0)) - NUM_FEATURES, F.lit(0))).alias("_surplus"),
        *[F.when(both, mask).alias(f"_mask{i}") for i, mask in enumerate(masks)],
    )
    differing = sum((F.bit_count(F.bit_or(f"_mask{i}")) for i in range(len(masks))), F.max("_surplus"))
    return (
        compared.groupBy(*LINE_KEYS)
        .agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("copies"),
            F.bool_or("_accepted").alias("_accepted"),
            F.bool_and("_same_key").alias("same_key"),
            differing.cast("int").alias("differing_features"),
        )
        .withColumn(
            "status",
            F.when(F.col("copies") == 0, "missing")
            .when(~F.col("_accepted"), "unexpected")
            .when(~F.col("same_key") | (F.col("differing_features") > 0), "changed")
            .when(F.col("copies") > 1, "repeated")
            .otherwise("matched"),
        )
        .select(*LINE_KEYS, "status", "copies", "same_key", "differing_features")
    )

"""Expressions over the measurement struct ``meas_value``.

``meas_value`` is ``struct<value double, undetected bool, estimated bool, rejected bool,
greater_than bool>``. The flags use SQL three-valued logic, which the report columns keep.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAS_TYPE = (
    "struct<value:double,undetected:boolean,estimated:boolean,rejected:boolean,greater_than:boolean>"
)

# Qualifier letters in report order: undetected, estimated, rejected, greater than.
QUALIFIER_LETTERS = (("undetected", "U"), ("estimated", "J"), ("rejected", "R"), ("greater_than", ">"))


def result(meas: Column) -> Column:
    """The numeric result; null when the struct is null."""
    return meas.getField("value")


def detected(meas: Column) -> Column:
    """'False' when the value is flagged undetected, else 'True' (a null flag gives 'True')."""
    return F.when(meas.getField("undetected"), F.lit("False")).otherwise(F.lit("True"))


def qualifiers(meas: Column) -> Column:
    """Qualifier letters of the true flags, in U, J, R, > order.

    Null when all four flags are false. Null flags add no letter, so a row whose flags are
    all null, or one null and the rest false, gives the empty string.
    """
    flags = [meas.getField(name) for name, _ in QUALIFIER_LETTERS]
    all_false = None
    for flag in flags:
        cond = flag == F.lit(False)
        all_false = cond if all_false is None else (all_false & cond)
    letters = F.concat(
        *[F.when(meas.getField(name), F.lit(letter)).otherwise(F.lit("")) for name, letter in QUALIFIER_LETTERS]
    )
    return F.when(all_false, F.lit(None).cast("string")).otherwise(letters)


def parse_qualifiers(value: Column, lab_flags: Column) -> Column:
    """Build ``meas_value`` from a value and the lab's raw qualifier text.

    Case-sensitive substring tests: '<MDL' is undetected, 'J' estimated, an 'R' not
    directly followed by 'DL' rejected, and 'E' greater-than. Null text sets no flag.
    """
    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return F.struct(
        value.cast("double").alias("value"),
        flag(lab_flags.contains("<MDL")).alias("undetected"),
        flag(lab_flags.contains("J")).alias("estimated"),
        flag(lab_flags.rlike("R(?!DL)")).alias("rejected"),
        flag(lab_flags.contains("E")).alias("greater_than"),
    )


def is_rejected(passed: Column) -> Column:
    """Whether a reading is rejected: it failed calibration. Untested readings are not."""
    return F.coalesce(passed == F.lit(False), F.lit(False))


def with_rejected(meas: Column, failed: Column) -> Column:
    """``meas`` with ``rejected`` set true where ``failed`` is true; other fields unchanged.

    A failed reading without a measurement struct gets one holding only the flag.
    """
    only_flag = F.struct(
        F.lit(None).cast("double").alias("value"),
        *[
            (F.lit(True) if name == "rejected" else F.lit(None).cast("boolean")).alias(name)
            for name, _ in QUALIFIER_LETTERS
        ],
    )
    flagged = F.when(meas.isNull(), only_flag).otherwise(meas.withField("rejected", F.lit(True)))
    return F.when(failed, flagged).otherwise(meas)

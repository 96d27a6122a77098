"""Numbers stored as bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def big_endian_double(value: Column) -> Column:
    """The double in 8 big-endian bytes; null for null and for any other length.

    Sign, exponent and fraction are read from the hexadecimal digits.  All steps are exact.
    """
    digits = F.hex(value)
    head = F.conv(F.substring(digits, 1, 3), 16, 10).cast("int")
    fraction = F.conv(F.substring(digits, 4, 13), 16, 10).cast("double") / float(2**52)
    sign, exponent = F.when(head >= 2048, -1.0).otherwise(1.0), head % 2048
    number = (F.when((exponent == 2047) & (fraction > 0), float("nan"))
              .when(exponent == 2047, sign * float("inf"))
              .when(exponent == 0, sign * fraction * 2.0**-1022)
              .otherwise(sign * (1.0 + fraction) * F.pow(F.lit(2.0), exponent - 1023)))
    return F.when(F.octet_length(value) == 8, number)

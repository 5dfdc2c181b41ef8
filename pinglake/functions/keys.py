"""The stand-in driver key of a vehicle.

The fleet has no vehicle-to-driver assignment table; drivers are assigned by
the vehicle id's number: ``n % modulus + 1``.  ``%`` keeps the sign of ``n``
(``-7 % 5 = -2``), exactly like Java and SQL remainders, so the key of a
negative number can be zero or negative and then matches nobody.
"""

from pyspark.sql import Column, functions as F

from pinglake.functions.util import as_col

DEFAULT_MODULUS = 5

# A 32-bit signed decimal integer: optional sign, ASCII digits only.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def numeric_suffix(vehicle_id: Column | str) -> Column:
    """The number of a vehicle id: its text from the third character on.

    The two-character prefix is not checked.  Leading and trailing spaces are
    ignored; anything else that is not a plain decimal integer (letters,
    full-width digits, a decimal point, an empty text) or that overflows 32 bits
    gives null.
    """
    text = F.trim(F.substring(as_col(vehicle_id), 3, 1 << 30))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def driver_key(vehicle_id: Column | str, modulus: int = DEFAULT_MODULUS) -> Column:
    """``numeric_suffix(vehicle_id) % modulus + 1`` as an int; null when there is no number."""
    return (numeric_suffix(vehicle_id) % F.lit(modulus) + F.lit(1)).cast("int")


def driver_key_range(modulus: int = DEFAULT_MODULUS) -> tuple[int, int]:
    """Smallest and greatest key ``driver_key`` can return for ``modulus``."""
    return 2 - modulus, modulus

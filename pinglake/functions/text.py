"""Registry text clean-up."""

from pyspark.sql import Column, functions as F

from pinglake.functions.util import as_col


def one_line(text: Column | str, separator: str = ", ") -> Column:
    """Replace every line feed with ``separator``; everything else is kept.

    Spaces around the break, carriage returns, case and Unicode stay as they
    are; null stays null.
    """
    return F.replace(as_col(text), F.lit("\n"), F.lit(separator))

"""Product and supplier identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifiers are ten characters, zero-padded on the left.
ID_WIDTH = 10


def pad_id(col: Column | str, width: int = ID_WIDTH) -> Column:
    """Left-pad an id with zeros to ``width`` characters; longer ids are kept whole.

    ``lpad`` alone would cut an 11-character id down to 10, so it is applied
    only to shorter values.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)

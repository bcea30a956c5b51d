"""Row keys, partition keys and content hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY_WIDTH = 10
ID_BLOCK_BITS = 22
ID_BLOCKS = 1024


def row_key(entity_id: Column) -> Column:
    """Zero-pad the id to at least ten digits and reverse it to distribute consecutive ids evenly."""
    digits = entity_id.cast("string")
    return F.rpad(
        F.reverse(digits), F.greatest(F.length(digits), F.lit(ROW_KEY_WIDTH)), "0"
    )


def id_block(entity_id: Column) -> Column:
    """Map contiguous id ranges to ``ID_BLOCKS`` partitions, so a batch of recent ids touches few partitions."""
    return F.pmod(F.shiftright(entity_id, ID_BLOCK_BITS), F.lit(ID_BLOCKS)).cast("int")


def digest(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of ``columns`` that also accounts for which values are null."""
    return F.xxhash64(
        F.lit(seed), *[F.col(name).isNull() for name in columns], *columns
    )

"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsieve.functions.binding import let

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def digest(value: Column | str) -> Column:
    """Hash a string to a 32-byte SHA-256 join key. Null maps to a distinct, empty key."""
    return F.coalesce(F.unhex(F.sha2(value, 256)), F.lit(b""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)

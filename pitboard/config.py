"""Report scope and Spark session settings for performance tuning."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitboard.functions.dates import ISO_FORMAT, validate_date_format


@dataclass(frozen=True)
class Scope:
    """Season and driver filters, and output limits, for the charts.

    Both years are inclusive. ``top_n`` is the length of every top-N list, and ``recent_seasons``
    is the number of seasons with race-by-race leaderboards. Birth dates are parsed with the first matching
    format in ``birth_date_formats``; if none matches, the age is unknown and the driver passes the age filter.
    With ``infer_birth_date_format``, all dates are parsed with whichever of those formats matches the most values.
    """

    first_year: int = 2000
    last_year: int = 2024
    min_age: int = 18
    top_n: int = 10
    recent_seasons: int = 5
    birth_date_formats: tuple[str, ...] = (ISO_FORMAT,)
    infer_birth_date_format: bool = False

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} lies after last_year {self.last_year}"
            )
        if self.top_n < 1 or self.recent_seasons < 1:
            raise ValueError("top_n and recent_seasons must be at least 1")
        if not self.birth_date_formats:
            raise ValueError("birth_date_formats must name at least one format")
        for date_format in self.birth_date_formats:
            validate_date_format(date_format)

    @property
    def span(self) -> int:
        """The number of years covered."""
        return self.last_year - self.first_year + 1


DEFAULT_SCOPE = Scope()


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# These settings affect only the execution strategy, never the results.
# Maximum rows per group sorted and scanned by a single task. Larger groups are split into ranges.
WINDOW_LIMIT = PositiveIntSetting("spark.pitboard.windowLimit", 20_000)
# Maximum group members compared pairwise by a single task.
PAIR_LIMIT = PositiveIntSetting("spark.pitboard.pairLimit", 64)
# Maximum rows (of a few numeric columns each) that an iterative job broadcasts instead of shuffling.
BROADCAST_LIMIT = PositiveIntSetting("spark.pitboard.broadcastLimit", 200_000)
# Bytes read per streaming source per micro-batch, which bounds the data a hot key can send to one task.
BATCH_BYTES = PositiveIntSetting("spark.pitboard.batchBytes", 4 << 30)
# Maximum join keys to build a Bloom filter for. Every task gets a copy, at two bytes per key.
FILTER_KEYS = PositiveIntSetting("spark.pitboard.filterKeys", 4_000_000)
# Bytes of a single file that a task copies to the destination, or buffers in memory to compute a checksum.
COPY_BYTES = PositiveIntSetting("spark.pitboard.copyBytes", 64 << 20)

# Maximum bytes of whole input splits a quoted CSV field may span before the file is rejected for an unmatched quote.
RECORD_BYTES = PositiveIntSetting("spark.pitboard.recordBytes", 64 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to a repartition prevents Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Console sink that prints a preview of each micro-batch for monitoring."""

from pyspark.sql import DataFrame

PREVIEW_RECORDS = 10


def first_records(records: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first records in stream order. Runs as a per-partition top-N, not a full sort."""
    return records.orderBy("sequence_no").limit(limit)


def preview(records: DataFrame, title: str) -> int:
    """Print the first records, one per line, and return the number printed."""
    rows = first_records(records).collect()
    if rows:
        print(title, *(" ".join(map(str, row)) for row in rows), sep="\n  ", flush=True)
    return len(rows)

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from swelter.sinks.post_log import PostLog, compact_post_log
from swelter.storage import Storage
from tests.rows import make_df, to_sorted_tuples, parse_utc


@pytest.fixture
def log(spark, output) -> PostLog:
    return PostLog(spark, output)


@pytest.fixture
def posts(spark):
    """Return a factory for posts timestamped 23:59 UTC on day `post_id // 10` of January 2024."""

    def make_posts(*post_ids: int):
        rows = [
            {
                "post_id": post_id,
                "posted_at": parse_utc(f"2024-01-{post_id // 10:02d} 23:59"),
            }
            for post_id in post_ids
        ]
        return make_df(spark, "telemetry_posts", rows)

    return make_posts


def ids(log: PostLog) -> list[int]:
    return [post_id for (post_id,) in to_sorted_tuples(log.read(), "post_id")]


def get_input_files(log: PostLog, substring: str = "") -> set[str]:
    return {path for path in log.read().inputFiles() if substring in path}


def test_compaction_rewrites_only_partitions_with_new_batches(spark, log, posts):
    log.append(
        posts(10, 11, 11, 20, 21).withColumn("odd", F.col("post_id") % 2),
        batch_by="odd",
    )
    assert ids(log) == [10, 11, 20, 21]
    log.compact()
    first_day_files = get_input_files(log, "2024-01-01")

    log.append(posts(21, 22, 30))
    assert ids(log) == [10, 11, 20, 21, 22, 30]
    compacted_df = compact_post_log(spark, log.path)
    compacted_files = get_input_files(log)
    log.compact()

    assert to_sorted_tuples(compacted_df, "post_id", "post_day") == [
        (post_id, date(2024, 1, post_id // 10)) for post_id in (10, 11, 20, 21, 22, 30)
    ]
    assert len(first_day_files) == 1 and first_day_files < compacted_files
    assert (
        len(compacted_files) == 3
        and get_input_files(log, "post_day=") == compacted_files
    )


def test_batch_appended_during_compaction_is_preserved(log, posts, monkeypatch):
    original_publish_text = Storage.publish_text

    def append_then_publish(storage, path, text):
        log.append(posts(11))
        assert ids(log) == [10, 11]
        original_publish_text(storage, path, text)

    log.append(posts(10))
    with monkeypatch.context() as patch:
        patch.setattr(Storage, "publish_text", append_then_publish)
        log.compact()

    assert ids(log) == [10, 11] and get_input_files(log, "batch_id=")
    log.compact()
    assert ids(log) == [10, 11] and not get_input_files(log, "batch_id=")


def test_interrupted_compaction_loses_no_data(log, posts, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    log.append(posts(10, 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "publish_text", raise_interrupted)
        log.compact()

    assert ids(log) == [10, 20]
    log.compact()
    assert ids(log) == [10, 20]


def test_log_remains_usable_after_deleting_unused_folders(log, posts):
    for post_id in (10, 11):
        log.append(posts(post_id))
        log.compact()

    unused_folders = log.unused_folders()
    for folder in unused_folders:
        shutil.rmtree(folder)
    log.append(posts(12))

    assert len(unused_folders) == 3
    assert ids(log) == [10, 11, 12]

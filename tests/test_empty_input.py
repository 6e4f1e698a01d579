from concurrent.futures import ThreadPoolExecutor

from swelter.jobs import JOBS
from swelter.sources.tables import SCHEMAS
from tests.rows import write_tables


def test_every_job_returns_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()))

    with ThreadPoolExecutor(max_workers=6) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, data_dir).collect()), JOBS.values()
        )

    assert dict(zip(JOBS, row_counts)) == dict.fromkeys(JOBS, 0)

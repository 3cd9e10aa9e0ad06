"""Every job runs on tables that are empty, that hold only keys, or that hold a single row."""

import inspect
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabulark.jobs import all_jobs
from tabulark.runtime import run_concurrently
from tabulark.sources.schemas import SCHEMAS
from tests.support import write_table

MODEL_TABLES = ("word_vectors", "model_weights")
# These take a model, an index or a single file. They have tests of their own.
JOBS_REQUIRING_ARTIFACTS = (
    "score_areas",
    "score_reviews",
    "build_recommender_index",
    "serve_recommendations",
)
JOBS_REQUIRING_EXTRA_INPUTS = (*JOBS_REQUIRING_ARTIFACTS, "csv_file_import")
REQUESTS = [{"request_id": 1, "reviewer_name": "Nobody", "birth_year": 1990}]
FIRST_COLUMNS = {next(iter(columns)) for columns in SCHEMAS.values()}
NON_NULLABLE_COLUMNS = FIRST_COLUMNS | {
    "state_name",
    "full_name",
    "model_name",
    "epoch_no",
}
VARIANTS = {
    "empty": lambda rows: [],
    "only_keys": lambda rows: [
        {name: row[name] for name in NON_NULLABLE_COLUMNS & set(row)} for row in rows
    ],
    "one_row": lambda rows: rows[:1],
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_no_job_fails(spark, data_dir, tmp_path, variant):
    write_table(tmp_path / "requests.parquet", "requests", VARIANTS[variant](REQUESTS))
    for table in SCHEMAS.keys() - {"requests"}:
        original = pq.read_table(Path(data_dir, f"{table}.parquet"))
        rows = (
            original.to_pylist()
            if table in MODEL_TABLES
            else VARIANTS[variant](original[:12].to_pylist())
        )
        write_table(tmp_path / f"{table}.parquet", table, rows)

    def failure(job) -> str | None:
        briefly = {"epochs": 2} if "epochs" in inspect.signature(job).parameters else {}
        try:
            job(spark, str(tmp_path), **briefly).collect()
        except Exception as error:
            return f"{job.__name__}: {error!r} {str(error)[-500:]}"
        return None

    jobs = [
        job
        for name, job in all_jobs().items()
        if name not in JOBS_REQUIRING_EXTRA_INPUTS
    ]
    failures = [
        text
        for text in run_concurrently(spark, (partial(failure, job) for job in jobs))
        if text
    ]
    assert not failures, "\n".join(failures)

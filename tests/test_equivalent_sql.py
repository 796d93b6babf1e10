"""Tests that every job with an equivalent SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sheetmill.cli import find_jobs

JOBS = find_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a (dtypes, rows) future per selected job. Jobs mostly wait on small inputs, so they run concurrently."""

    def run_job(job: str):
        df = JOBS[job](spark, data_dir)
        return df.dtypes, df.collect()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_job, job)
        for job in dict.fromkeys(case["job"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


def test_approx_label_counts_are_within_five_percent(spark, data_dir, oracle):
    estimates = sorted(JOBS["approx_label_counts"](spark, data_dir).collect())
    for estimated, exact in zip(
        estimates, sorted(oracle.result("exact_label_counts").fetchall()), strict=True
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir, oracle
):
    estimates = sorted(JOBS["approx_value_quantiles"](spark, data_dir).collect())
    for row, (flow, year, values) in zip(
        estimates, sorted(oracle.result("reported_values").fetchall()), strict=True
    ):
        assert row[:3] == (flow, year, len(values))
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )

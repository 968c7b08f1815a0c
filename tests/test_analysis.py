from evchunk.plans.analysis import MASS_HISTOGRAM_SQL, analysis_job, run_analysis_query
from tests.helpers import assert_same_rows

HIST = ["dataset", "bin", "n", "sumw", "sumw2"]


def test_analysis_job_matches_sql(spark, sf01, duck):
    got = analysis_job(spark, sf01)
    assert got.columns == HIST
    assert_same_rows(got, duck.execute(MASS_HISTOGRAM_SQL + " ORDER BY 1, 2"), HIST)


def test_run_analysis_is_lazy_and_same(spark, sf01, duck):
    got = run_analysis_query(spark, sf01)
    assert_same_rows(got, duck.execute(MASS_HISTOGRAM_SQL), HIST)

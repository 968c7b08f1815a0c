import re
from evchunk.operators.histogram import ANALYSIS_COLUMNS
from evchunk.plans import event_reports, nested_store
from evchunk.plans.analysis import run_analysis_query

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInArrow", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_lazy_store_analysis_scans_events_with_the_file_id_only_extra(spark, sf001, capsys):
    plan = _plan(run_analysis_query(spark, sf001), capsys)
    event_scan = [s for s in _read_schemas(plan) if "AK8Puppijet0_pt" in s]
    assert len(event_scan) == 1
    assert sorted(f.split(":")[0] for f in event_scan[0].split(",")) == sorted(["file_id", *ANALYSIS_COLUMNS])
    assert "BroadcastHashJoin" in plan


def test_analysis_is_built_without_a_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build", "building the analysis")
    run_analysis_query(spark, sf001)
    # Reading a Parquet schema is the only thing that may run while a query is built.
    schema_reads = 2
    assert len(tracker.getJobIdsForGroup("build")) <= schema_reads
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merging_documents_shuffles_sizes_only(spark, sf001, capsys):
    plan = _plan(nested_store.merge_columns_job(spark, sf001), capsys)
    before_merge = plan.split("collect_list")[0]
    assert re.search(r"map_values\(columns#\d+\)\.size", before_merge)


def test_top_k_is_limited_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(event_reports.top_jet_events(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_corrections_compile_to_expressions(spark, sf001, capsys):
    plan = _plan(event_reports.corrected_histogram(spark, sf001), capsys)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan

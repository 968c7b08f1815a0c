import pytest

from evchunk.errors import ColumnRequestError
from evchunk.operators.chunking import load_event_store
from evchunk.plans.analysis import run_analysis

HIST = ["dataset", "bin", "n", "sumw", "sumw2"]


def _rows(df):
    return sorted((r["dataset"], r["bin"], r["n"], round(r["sumw"], 6), round(r["sumw2"], 6)) for r in df.collect())


def test_unknown_or_empty_column_list_is_an_error(spark, sf001):
    store = load_event_store(spark, sf001)
    with pytest.raises(ColumnRequestError):
        run_analysis(store, [])
    with pytest.raises(ColumnRequestError):
        run_analysis(store, ["passJson", "no_such_column"])


def test_no_selected_events_gives_no_rows(spark, sf001):
    store = load_event_store(spark, sf001).where("passJson = 2")
    assert run_analysis(store, ["passJson", "AK8Puppijet0_pt", "AK8Puppijet0_msd", "scale1fb"]).count() == 0

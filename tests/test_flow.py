"""End-to-end tests for the pipeline and CLI. The input feedback is synthetic."""

import pytest

from feedbackmart.cli import main
from feedbackmart.plans.flow import Site, run_flow
from feedbackmart.plans.raw_load import QUARANTINE
from feedbackmart.plans.sentiment import PREDICTIONS
from feedbackmart.schema import (
    CUSTOMER_DIM,
    FEED,
    FEEDBACK_FACT,
    LEXICON,
    RAW_TABLES,
    REVIEW_DIM,
    STAR_TABLES,
    WIDE_FEEDBACK,
)
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import TableFolder
from tests.support import values

LOADS = ("raw", "warehouse")


class SimulatedCrash(Exception):
    pass


def crash_after(crash_step):
    def on_step(step):
        if step == crash_step:
            raise SimulatedCrash

    return on_step


@pytest.fixture(scope="module")
def inbox(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("flow") / "inbox")
    CSV.write(TableFolder(spark, awkward_dir)[FEED].repartition(3), folder)
    return folder


def collect_site_rows(stores):
    raw = stores.raw.snapshot()
    warehouse = stores.warehouse.snapshot()
    dfs = [
        *(raw[table] for table in RAW_TABLES),
        *(warehouse[table] for table in STAR_TABLES),
    ]
    return [values(df) for df in (*dfs, raw[QUARANTINE].select("line_no"))]


def test_all_stages_run_and_reload_is_idempotent(spark, awkward_dir, inbox, tmp_path):
    lexicon = Lexicon(TableFolder(spark, awkward_dir)[LEXICON])
    first_run = run_flow(spark, inbox, str(tmp_path), lexicon)
    exports = first_run.site.exports.snapshot()
    warehouse = first_run.warehouse.after
    for table in STAR_TABLES:
        assert (
            values(exports[table], table.key)
            == values(warehouse[table], table.key)
            != []
        )
    assert values(exports[PREDICTIONS], "review_id") == values(
        warehouse[REVIEW_DIM], "review_id"
    )

    second_run = run_flow(spark, inbox, str(tmp_path), stages=LOADS)
    expected_growth = [
        (name, added, 0) for name, _, added in values(first_run.table_growth())
    ]
    assert values(second_run.table_growth()) == expected_growth


def test_crash_recovery_matches_uninterrupted_run(spark, inbox, tmp_path):
    restarted_stores = Site(spark, str(tmp_path / "disturbed"))
    for step in ("raw", "date_dim", "feedback_fact"):
        with pytest.raises(SimulatedCrash):
            run_flow(
                spark, inbox, str(tmp_path / "disturbed"), on_step=crash_after(step)
            )
        assert (
            restarted_stores.warehouse.snapshot().folders
            == restarted_stores.exports.snapshot().folders
            == {}
        )
    run_flow(spark, inbox, str(tmp_path / "disturbed"), stages=LOADS)
    baseline_stores = run_flow(
        spark, inbox, str(tmp_path / "undisturbed"), stages=LOADS
    ).site
    assert collect_site_rows(restarted_stores) == collect_site_rows(baseline_stores)


def test_unknown_stage_is_rejected(spark, inbox, tmp_path):
    with pytest.raises(ValueError, match="wharehouse"):
        run_flow(spark, inbox, str(tmp_path), stages=["raw", "wharehouse"])


def test_cli_processes_plain_export_end_to_end(spark, tmp_path, capsys):
    header = (
        "FeedbackID,CustomerID,CategoryID,OrderID,ProductID,ReviewID,FirstName,LastName,Email,"
        "Location,FeedbackDate,Year,OrderDate,OrderStatus,TotalAmount,ProductCategory,ReviewText,"
        "Sentiment,Rating"
    )
    reviews = ['"Great straps, great strap.",positive,5', '"Awful, sadly.",negative,1']
    rows = [
        f'{n},{n},{n},{n},{n},{n},Ada,Quill,a@x.example,"Town, Land",2025-01-09,2025,2025-01-02,'
        f"Shipped,19.5,Toys,{reviews[n % 2]}"
        for n in range(30)
    ]
    (tmp_path / "delivery.csv").write_text("\n".join([header, *rows]))
    site_args = ["--site", str(tmp_path / "site")]
    for command in (
        ["run", "--plain", "--input", str(tmp_path / "delivery.csv")],
        ["report", "--as-of", "2025-06-30T12:00"],
        ["flatten"],
        ["tidy", "--dates"],
        ["check"],
        ["status"],
    ):
        assert main(command + site_args) == 0

    stores = Site(spark, str(tmp_path / "site"))
    exports = stores.exports.snapshot()
    assert exports[FEEDBACK_FACT].count() == exports[WIDE_FEEDBACK].count() == 30
    assert set(values(exports[CUSTOMER_DIM], "customer_location")) == {"Town, Land"}
    assert exports[PREDICTIONS].filter("sentiment = predicted_sentiment").count() == 30
    assert capsys.readouterr().out.count("reports\t") == 7
